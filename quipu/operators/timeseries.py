"""Period totals, calendar predecessors, growth ranking and day classes.

Windows here run only after aggregation, on one row per period (a month, a day
of one year), so their partitions are bounded by the calendar and not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_by_period(df: DataFrame, period: Column, value: str, period_name: str = "period",
                     total_name: str = "total") -> DataFrame:
    """Sum of ``value`` per period, over rows where ``value`` is not null; empty periods are absent."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(period.alias(period_name))
            .agg(F.sum(value).alias(total_name)))


def with_previous_period(totals: DataFrame, period: str, total: str, previous_of: Column,
                         previous_name: str = "previous_total", series: list[str] | None = None) -> DataFrame:
    """Pair each period with its calendar predecessor's total (within the same ``series``, if given).

    ``previous_of`` computes the predecessor's label from ``period``.  The pair
    is an equi-join of the totals with themselves, so a period whose
    predecessor has no total is absent: gaps are never bridged the way a plain
    ``lag`` would bridge them.
    """
    keys = list(series or [])
    current = totals.select(*keys, F.col(period), F.col(total), previous_of.alias("__previous"))
    previous = totals.select(*keys, F.col(period).alias("__previous"), F.col(total).alias(previous_name))
    return current.join(previous, keys + ["__previous"]).drop("__previous")


def growth_ranking(pairs: DataFrame, period: str, total: str, previous: str = "previous_total",
                   series: list[str] | None = None) -> DataFrame:
    """growth_pct = (total - previous) / previous * 100 when previous > 0, else 0; ranked 1..n
    by growth descending, ties to the earlier period, no shared ranks (per series, if given).

    The ranking window holds one row per period of a series, so its partitions
    are bounded by the calendar.
    """
    growth = F.when(F.col(previous) > 0, (F.col(total) - F.col(previous)) / F.col(previous) * 100.0).otherwise(0.0)
    with_growth = pairs.withColumn("growth_pct", growth)
    order = Window.partitionBy(*(series or [])).orderBy(F.col("growth_pct").desc(), F.col(period).asc())
    return with_growth.withColumn("rank", F.row_number().over(order))


def with_annual_baseline(daily: DataFrame, day: str = "day", total: str = "total_energy",
                         mean_name: str = "mean_daily_energy") -> DataFrame:
    """Attach to each day its year and the mean total of that year's days (days with a total only).

    A window per year over daily rows: at most 366 rows per window partition.
    """
    per_year = Window.partitionBy("year")
    return daily.withColumn("year", F.year(day)).withColumn(mean_name, F.avg(total).over(per_year))


def classify_days(daily: DataFrame, day: str = "day", total: str = "total_energy", high: float = 1.5,
                  low: float = 0.5) -> DataFrame:
    """Each day with its total, its year's mean daily total and its class: ``high`` when the total is at
    least ``high`` x the mean, ``medium`` when at least ``low`` x, else ``low``."""
    with_baseline = with_annual_baseline(daily, day, total)
    mean = F.col("mean_daily_energy")
    day_class = (F.when(F.col(total) >= mean * high, F.lit("high"))
                 .when(F.col(total) >= mean * low, F.lit("medium")).otherwise(F.lit("low")))
    return with_baseline.select(F.col(day), F.col("year").cast("int").alias("year"), F.col(total), mean,
                                day_class.alias("day_class"))


def annual_day_classes(daily: DataFrame, day: str = "day", total: str = "total_energy",
                       high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Per year: days with a total, their mean total, the high threshold and counts of high,
    medium and low days against that year's mean (the per-day classes of ``classify_days``, counted)."""
    classes = classify_days(daily, day, total, high, low)
    counts = classes.groupBy("year").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.first("mean_daily_energy").alias("mean_daily_energy"),
        F.count_if(F.col("day_class") == "high").alias("high_days"),
        F.count_if(F.col("day_class") == "medium").alias("medium_days"),
        F.count_if(F.col("day_class") == "low").alias("low_days"))
    return counts.select("year", "day_count", "mean_daily_energy",
                         (F.col("mean_daily_energy") * high).alias("high_threshold"), "high_days", "medium_days",
                         "low_days")
