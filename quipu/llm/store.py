"""Intermediate tables on shared storage, and reading the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.session import shared_root
from quipu.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and return the written table.

    This cuts the lineage: whatever follows reads finished files, also after executors are lost, and values that
    depend on how rows were dealt to tasks stay fixed.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(keys: DataFrame, most: int = 4_000_000) -> DataFrame:
    """Write a one-column table of numbers and mark it for broadcast if it has at most ``most`` rows (32 MB).

    A join with long texts then leaves the texts where they are; with more rows Spark shuffles both sides.
    """
    written = stored(keys, "keys")
    return F.broadcast(written) if written.count() <= most else written


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")
