"""Where road accidents concentrate: harm per kilometre of each road.

Reports are reduced to one row per kilometre before any ranking, and a road has at most 10,000 kilometres, so the
ranking windows stay small however many reports there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions import strip_unicode_space
from quipu.plans.accidents import CLEAN_ACCIDENTS_SQL, clean_accidents

KILOMETRE = r"^([0-9]{1,4})(?:\+[0-9]{3})?\z"  # whole kilometres, with or without metres ("123+500")
DEATH_WEIGHT = 3


def harm_by_kilometre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, victims and severity per road and kilometre; reports without either are left out."""
    placed = clean_accidents(spark, tables_dir).select(
        F.upper(strip_unicode_space("codigo_via")).alias("road"),
        F.regexp_extract("km", KILOMETRE, 1).try_cast("int").alias("km"), "nro_fallecidos", "nro_heridos")
    return placed.where((F.col("road") != "") & F.col("km").isNotNull()).groupBy("road", "km").agg(
        F.count(F.lit(1)).alias("accident_count"), F.sum("nro_fallecidos").alias("deaths"),
        F.sum("nro_heridos").alias("injuries")).withColumn(
        "severity", F.col("deaths") * DEATH_WEIGHT + F.col("injuries"))


def road_accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, victims and severity per road and kilometre, with the kilometre's rank on its road and the share of
    the road's severity reached so far."""
    totals = harm_by_kilometre(spark, tables_dir)
    road = Window.partitionBy("road")
    worst_first = road.orderBy(F.desc("severity"), "km")
    reached = F.sum("severity").over(worst_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("severity").over(road)
    return totals.select("*", F.row_number().over(worst_first).alias("road_rank"),
                         F.when(total != 0, reached / total).otherwise(0.0).alias("cumulative_share"))


STRETCHES_SCHEMA = ("road string, start_km int, end_km int, accident_count long, deaths long, injuries long, "
                    "severity long, stretch_rank int")


def _apart(stretches: pd.DataFrame) -> pd.DataFrame:
    """The stretches of one road worst first, without those that overlap a worse one."""
    worst = stretches.sort_values(["severity", "start_km"], ascending=[False, True])
    covered, kept = set(), []
    for start, end in zip(worst["start_km"], worst["end_km"]):
        free = covered.isdisjoint((start, end))  # all are equally long, so an overlap covers one of the ends
        covered.update(range(start, end + 1) if free else ())
        kept.append(free)
    chosen = worst[kept]
    return chosen.assign(stretch_rank=range(1, len(chosen) + 1))


def worst_road_stretches(spark: SparkSession, tables_dir: str, length: int = 5) -> DataFrame:
    """The worst stretches of ``length`` successive kilometres of each road, chosen worst first and none overlapping.

    A stretch begins at a kilometre with victims; the lower one comes first among equally severe ones.
    """
    ahead = Window.partitionBy("road").orderBy("km").rangeBetween(0, length - 1)
    sums = [F.sum(c).over(ahead).alias(c) for c in ("accident_count", "deaths", "injuries", "severity")]
    stretches = harm_by_kilometre(spark, tables_dir).select(
        "road", F.col("km").alias("start_km"), (F.col("km") + length - 1).alias("end_km"), *sums,
        (F.col("severity") > 0).alias("harmful")).where("harmful").drop("harmful")
    return stretches.groupBy("road").applyInPandas(_apart, STRETCHES_SCHEMA)


# Reference SQL (DuckDB) over a view ``road_accidents`` of the raw reports; used by the tests.
ROAD_ACCIDENT_HOTSPOTS_SQL = rf"""
WITH placed AS (
  SELECT upper(regexp_replace(codigo_via, '^[\s\v\x{{85}}\p{{Z}}]+|[\s\v\x{{85}}\p{{Z}}]+$', '', 'g')) AS road,
    TRY_CAST(regexp_extract(km, '^([0-9]{{1,4}})(\+[0-9]{{3}})?$', 1) AS INTEGER) AS km, nro_fallecidos, nro_heridos
  FROM ({CLEAN_ACCIDENTS_SQL})),
totals AS (
  SELECT road, km, count(*) AS accident_count, sum(nro_fallecidos)::BIGINT AS deaths,
    sum(nro_heridos)::BIGINT AS injuries, (3 * sum(nro_fallecidos) + sum(nro_heridos))::BIGINT AS severity
  FROM placed WHERE road <> '' AND km IS NOT NULL GROUP BY road, km)
SELECT *, row_number() OVER worst AS road_rank,
  CASE WHEN sum(severity) OVER (PARTITION BY road) = 0 THEN 0.0
    ELSE sum(severity) OVER worst / sum(severity) OVER (PARTITION BY road) END::DOUBLE AS cumulative_share
FROM totals WINDOW worst AS (PARTITION BY road ORDER BY severity DESC, km ROWS UNBOUNDED PRECEDING)
"""
