"""Running totals over a whole table, or over very large groups of it, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quipu.llm.store import stored


def running_totals(df: DataFrame, groups: list[str], order: list, totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{new column: whole-number column}`` of ``totals``, its sum over the rows before in the group.

    ``order`` (columns or expressions) should tell all rows of a group apart.  Rows are dealt by ranges of the group
    and the order, so a group of any size spreads over tasks; each range is summed on its own, and the sums of the
    ranges before it are added.  That second table has a row for each range and group met in it.
    """
    ranged = stored(df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                    .withColumn("_range", F.spark_partition_id())
                    .withColumn("_at", F.monotonically_increasing_id()), "ranged")
    same = [F.col(g) for g in groups]
    before = Window.partitionBy("_range", *same).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*same).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", *same).agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
    sums = sums.select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], *[
        F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in totals])
    match = F.col("_range") == F.col("_r")
    for i, g in enumerate(groups):
        match = match & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(new) for new, c in totals.items()])
    return local.join(sums, match).select(
        *df.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in totals])
