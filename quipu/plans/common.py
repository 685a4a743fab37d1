"""Helpers shared by the jobs: computing a result once and publishing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.session import run_folder
from quipu.sources.written import written_once
from quipu.sources.text import write_lines


def in_order(df: DataFrame) -> DataFrame:
    """Compute a short sorted result once and return it in the same order."""
    return written_once(df.withColumn("_place", F.monotonically_increasing_id())).orderBy("_place").drop("_place")


def publish_lines(result: DataFrame, job: str, line: Column, output_dir: str | None = None,
                  single_file: bool = True) -> DataFrame:
    """Compute ``result`` once, write it as one text line per row and return it.

    With ``single_file`` the result is first computed with full parallelism;
    only its finished rows are then gathered into one file (a report of one row
    per group, month or category).
    """
    kept = in_order(result) if single_file else written_once(result)
    folder = run_folder(result.sparkSession, job, output_dir)
    write_lines(kept, f"{folder}/lines", line, single_file=single_file)
    return kept


def save_table(df: DataFrame, job: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the job's run folder and return the written table."""
    folder = run_folder(df.sparkSession, job, output_dir)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.parquet(f"{folder}/table")
