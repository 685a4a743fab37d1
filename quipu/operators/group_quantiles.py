"""Exact quantiles of very many groups at once, whatever their sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.sources.written import written_once


def group_order_statistics(df: DataFrame, keys: list[str], value: str, percentages: list[float]) -> DataFrame:
    """The values around each quantile position of ``value`` in each group of ``keys``; null values are left out.

    With n values in ascending order from position 0, percentage p lies at p * (n - 1).  Returns the keys, ``n`` and, for
    the i-th percentage, ``low_i`` and ``high_i`` (the values at the positions around it) and ``part_i`` (how far it lies
    beyond the lower).  Equal values are counted before anything moves, and the counts are then dealt by ranges of key and
    value: a group with half of all rows is spread over tasks, each of which ranks its own range.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"))
    ranged = written_once(counts.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()))
    in_group = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_rows")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_of"), F.coalesce(F.sum("_rows").over(
            in_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_rows").over(in_group).alias("n"))
    same = F.col("_range") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    own = Window.partitionBy(*keys, "_range").orderBy("_value")
    placed = ranged.withColumn("_up_to", F.sum("_n").over(own)).join(ranges, same).withColumn(
        "_end", F.col("_before") + F.col("_up_to"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_n") <= position) & (position < F.col("_end")), F.col("_value")))

    figures = []
    for i, p in enumerate(percentages):
        position = F.lit(p) * (F.col("n") - 1)
        figures += [at(F.floor(position)).alias(f"low_{i}"), at(F.ceil(position)).alias(f"high_{i}"),
                    F.max(position - F.floor(position)).alias(f"part_{i}")]
    return placed.groupBy(*keys).agg(F.max("n").alias("n"), *figures)


def between(i: int, scale=lambda value: value) -> Column:
    """The i-th quantile of ``group_order_statistics`` by linear interpolation on a rising ``scale``."""
    low, high = scale(F.col(f"low_{i}")), scale(F.col(f"high_{i}"))
    return low + (high - low) * F.col(f"part_{i}")
