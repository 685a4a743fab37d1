"""Dimensions, one row per key, star joins and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.sources.written import DEFAULT_BROADCAST_ROWS, checked_broadcast


def extract_dimension(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of a projection (map-side de-duplication, then one shuffle)."""
    return df.select(columns).distinct()


def first_row_per_key(df: DataFrame, key: str | list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key, every value taken from the same source row.

    The chosen row is the smallest by ``order_by`` (then by the remaining
    columns, so the choice is deterministic).  It is an aggregation, not a
    window, so a key holding a large share of the rows is reduced on the map
    side instead of being sorted in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    order = list(order_by or [])
    ordered = order + [c for c in payload if c not in order]
    best = F.min(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ordered)])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best._{ordered.index(c)}").alias(c) for c in payload])


def latest_row_per_key(df: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """One row per key, the one with the largest ``version`` columns, most important first.

    ``key`` and ``version`` together are all columns.  Nulls are equal in keys and below every value in versions.
    """
    latest = df.groupBy(*key).agg(F.max(F.struct(*version)).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def star_join(fact: DataFrame, dimensions: list[tuple[DataFrame, str]],
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner-join a fact to each dimension on its key; unmatched facts drop out.

    A key carried by two dimension rows doubles its facts, as an inner join
    does.  Dimensions are broadcast when their size is proven small.
    """
    joined = fact
    for dim, key in dimensions:
        joined = joined.join(checked_broadcast(dim, max_broadcast_rows), key)
    return joined


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a per-partition top-k and a merge, not a full sort)."""
    return df.orderBy(*order).limit(k)


def run_sql(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames passed by name: ``run_sql(spark, "SELECT * FROM {staff}", staff=df)``.

    The DataFrames are bound as query parameters, not registered as session-wide
    views, so concurrent jobs in one session cannot see or replace each other's
    tables.  Catalyst plans the query exactly as it would the DataFrame calls.
    """
    return spark.sql(query, **tables)
