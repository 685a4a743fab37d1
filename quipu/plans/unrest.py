"""Episodes of volcanic unrest, and event types predicted from earlier years."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.operators.timeseries import with_annual_baseline
from quipu.plans.common import save_table
from quipu.plans.seismic import (CLEAN_SEISMIC_EVENTS_SQL, DURATION, ENERGY, EVENT_TIME, FREQUENCY, clean_event_rows,
                                 read_seismic_export)

MEASURES = [FREQUENCY, DURATION, ENERGY]


def seismic_energy_episodes(spark: SparkSession, tables_dir: str, high: float = 1.5) -> DataFrame:
    """Unbroken runs of days whose energy is at least ``high`` times their year's daily mean.

    Each with its length, energy, events that have an energy, and its strongest day (the earliest on ties).  Runs are
    found on one row per day, so the only window over all rows is bounded by the calendar.
    """
    events = clean_event_rows(read_seismic_export(spark, tables_dir)).where(F.col(ENERGY).isNotNull())
    daily = events.groupBy(F.to_date(EVENT_TIME).alias("day")).agg(
        F.sum(ENERGY).alias("total_energy"), F.count(F.lit(1)).alias("events"))
    strong = with_annual_baseline(daily).where(F.col("total_energy") >= F.col("mean_daily_energy") * high)
    # Within a run, the date and the row number grow together.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    strongest = F.min(F.struct((-F.col("total_energy")).alias("energy"), "day"))
    return strong.withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("day_count"),
        F.sum("total_energy").alias("total_energy"), F.sum("events").alias("event_count"),
        strongest.alias("peak")).select(
        "start_day", "end_day", "day_count", "total_energy", "event_count", F.col("peak.day").alias("peak_day"),
        (-F.col("peak.energy")).alias("peak_energy"))


def swarms(events: DataFrame, gap: str = "6 hours", least: int = 5) -> DataFrame:
    """Bursts of at least ``least`` events at one volcano, each at most ``gap`` after the one before.

    With its first and last event, number of events, energy, and the time of its strongest event (the earliest on ties,
    null when none has an energy).  As an aggregation over session windows it also runs on a stream.
    """
    # A session ends just before its gap is over; event times are whole seconds.
    burst = F.session_window(EVENT_TIME, f"{gap} 1 millisecond")
    strength = F.when(F.col(ENERGY).isNotNull(), F.struct(
        F.col(ENERGY), (-F.unix_seconds(F.col(EVENT_TIME).cast("timestamp"))).alias("earliness"), F.col(EVENT_TIME)))
    found = events.groupBy("VOLCAN", burst).agg(
        F.min(EVENT_TIME).alias("start_time"), F.max(EVENT_TIME).alias("end_time"), F.count(F.lit(1)).alias("event_count"),
        F.sum(F.coalesce(ENERGY, F.lit(0.0))).alias("total_energy"), F.max(strength).alias("peak"))
    return found.where(F.col("event_count") >= least).select(
        "VOLCAN", "start_time", "end_time", "event_count", "total_energy", F.col(f"peak.{EVENT_TIME}").alias("peak_time"))


def _log_density(profile) -> F.Column:
    """Log of a type's prior times its three normal densities, without the factor that all types share."""
    terms = [F.pow((F.col(m) - F.lit(profile[f"mean_{m}"])) / F.lit(profile[f"std_{m}"]), F.lit(2.0)) / 2
             for m in MEASURES]
    return F.lit(math.log(profile["n"]) - sum(math.log(profile[f"std_{m}"]) for m in MEASURES)) - sum(terms[1:], terms[0])


def classify_event_types(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events of the latest year by actual type and the type that earlier years' Gaussian profiles make likeliest.

    A type whose earlier events all share one value of a measure has no usable profile.  Every scored event is written
    with its prediction.  Only the profiles, one row per event type, reach the driver.
    """
    events = clean_event_rows(read_seismic_export(spark, tables_dir)).dropna(subset=MEASURES)
    latest = events.agg(F.max(F.year(EVENT_TIME))).first()[0]
    earlier = events.where(F.year(EVENT_TIME) < F.lit(latest))
    spread = " and ".join(f"min_{m} < max_{m}" for m in MEASURES)
    profiles = earlier.groupBy("TIPO").agg(F.count(F.lit(1)).alias("n"), *[
        f(m).alias(f"{name}_{m}") for m in MEASURES
        for name, f in (("mean", F.avg), ("std", F.stddev_pop), ("min", F.min), ("max", F.max))]).where(spread).collect()
    profiles = sorted(profiles, key=lambda p: p["TIPO"])
    scored = events.where(F.year(EVENT_TIME) == F.lit(latest))
    if profiles:
        # The highest density wins, then the first type by code point.
        likeliest = F.array_max(F.array(*[F.struct(_log_density(p).alias("density"), F.lit(-i).alias("place"))
                                          for i, p in enumerate(profiles)]))
        names = F.array(*[F.lit(p["TIPO"]) for p in profiles])
        scored = scored.withColumn("predicted_type", F.element_at(names, 1 - likeliest["place"]))
    else:
        scored = scored.withColumn("predicted_type", F.lit(None).cast("string")).where("false")
    return save_table(scored, "classify_event_types", output_dir).groupBy("TIPO", "predicted_type").agg(
        F.count(F.lit(1)).alias("event_count"))


# Reference SQL (DuckDB) over a view ``seismic_events`` of the raw catalogue; used by the tests.
SEISMIC_ENERGY_EPISODES_SQL = f"""
WITH daily AS (
  SELECT DATETIME_UTC::DATE AS day, sum(ENERGIA) AS energy, count(*) AS events
  FROM ({CLEAN_SEISMIC_EVENTS_SQL}) WHERE ENERGIA IS NOT NULL GROUP BY 1),
strong AS (
  SELECT * FROM daily QUALIFY energy >= 1.5 * avg(energy) OVER (PARTITION BY year(day))),
runs AS (SELECT *, day - row_number() OVER (ORDER BY day)::INTEGER AS run FROM strong)
SELECT min(day) AS start_day, max(day) AS end_day, count(*) AS day_count, sum(energy) AS total_energy,
  sum(events)::BIGINT AS event_count, first(day ORDER BY energy DESC, day) AS peak_day, max(energy) AS peak_energy
FROM runs GROUP BY run
"""

CLASSIFY_EVENT_TYPES_SQL = f"""
WITH events AS (
  SELECT row_number() OVER () AS id, year(DATETIME_UTC) AS y, TIPO, FRECUENCIA_PRINCIPAL AS f, DURACION AS d, ENERGIA AS e
  FROM ({CLEAN_SEISMIC_EVENTS_SQL})
  WHERE FRECUENCIA_PRINCIPAL IS NOT NULL AND DURACION IS NOT NULL AND ENERGIA IS NOT NULL),
profiles AS (
  SELECT TIPO AS candidate, count(*) AS n, avg(f) AS mf, stddev_pop(f) AS sf, avg(d) AS md, stddev_pop(d) AS sd,
    avg(e) AS me, stddev_pop(e) AS se
  FROM events WHERE y < (SELECT max(y) FROM events) GROUP BY TIPO
  HAVING min(f) < max(f) AND min(d) < max(d) AND min(e) < max(e)),
scored AS (
  SELECT id, TIPO, candidate FROM events, profiles WHERE y = (SELECT max(y) FROM events)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    ln(n) - ln(sf) - ln(sd) - ln(se) - (((f - mf) / sf) ** 2 + ((d - md) / sd) ** 2 + ((e - me) / se) ** 2) / 2 DESC,
    candidate) = 1)
SELECT TIPO, candidate AS predicted_type, count(*) AS event_count FROM scored GROUP BY ALL
"""
