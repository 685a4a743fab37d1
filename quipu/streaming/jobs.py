"""The streaming jobs.

Each job takes the landing folder of its export files, a table folder and a
checkpoint folder (both in shared storage), starts its query and returns it.
With ``once=True`` (the default) the query processes every file that has
arrived and stops; started again later it continues with the new files only.
With ``once=False`` it keeps running and checks for files every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quipu.functions import month_text
from quipu.plans.accidents import clean_accident_rows, department_mode_totals
from quipu.plans.electricity import FACT_COLUMNS, fact_rows
from quipu.plans.energy_market import LINE, VERSION, line_versions
from quipu.plans.seismic import ENERGY, EVENT_TIME, clean_event_rows
from quipu.plans.unrest import swarms
from quipu.plans.usage_scoring import scorable_lines, with_predicted_use
from quipu.sources.tables import ACCIDENTS_SCHEMA, BILLING_SCHEMA, SEISMIC_SCHEMA
from quipu.streaming.core import append_to_table, arriving_files, keep_snapshot, read_snapshot
from quipu.streaming.latest import keep_latest, read_latest

MONTHLY_ENERGY_SCHEMA = T.StructType([T.StructField("month", T.StringType()),
                                      T.StructField("total_energy", T.DoubleType())])

DEPARTMENT_MODE_SCHEMA = T.StructType([
    T.StructField("departamento", T.StringType()), T.StructField("modalidad", T.StringType()),
    T.StructField("accident_count", T.LongType()), T.StructField("total_deaths", T.LongType()),
    T.StructField("total_injuries", T.LongType())])


def seismic_stream_clean(spark: SparkSession, landing: str, table: str, checkpoint: str, once: bool = True,
                         interval: str = "1 minute", file_format: str = "parquet") -> StreamingQuery:
    """Append cleaned seismic events to ``table`` as export files arrive (late events included)."""
    events = clean_event_rows(arriving_files(spark, landing, SEISMIC_SCHEMA, file_format))
    return append_to_table(events, table, checkpoint, once, interval)


def seismic_monthly_energy_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                  once: bool = True, interval: str = "1 minute",
                                  file_format: str = "parquet") -> StreamingQuery:
    """Keep total energy per ``yyyy-MM`` month current as events arrive.

    No watermark is set: an event months late still updates its month.  The
    state is one row per month, so it grows with the calendar, not the data.
    """
    events = clean_event_rows(arriving_files(spark, landing, SEISMIC_SCHEMA, file_format))
    totals = (events.where(F.col(ENERGY).isNotNull())
              .groupBy(month_text(EVENT_TIME).alias("month"))
              .agg(F.sum(ENERGY).alias("total_energy")))
    return keep_snapshot(totals, table, checkpoint, once, interval)


def read_monthly_energy(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table, MONTHLY_ENERGY_SCHEMA)


def accidents_stream_department_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                       once: bool = True, interval: str = "1 minute",
                                       file_format: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Keep accidents, deaths and injuries per (department, mode) current as report files arrive.

    Every column is read as text.  For semicolon-separated report files pass
    ``file_format="csv"`` and ``options={"header": "true", "sep": ";"}``.
    """
    reports = arriving_files(spark, landing, ACCIDENTS_SCHEMA, file_format, options=options)
    totals = department_mode_totals(clean_accident_rows(reports))
    return keep_snapshot(totals, table, checkpoint, once, interval)


def read_department_mode_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table, DEPARTMENT_MODE_SCHEMA)


CURRENT_LINES_SCHEMA = T.StructType([BILLING_SCHEMA[c] for c in (*FACT_COLUMNS, "GRUPO", "USO")])


def billing_stream_current_lines(spark: SparkSession, landing: str, table: str, checkpoint: str, once: bool = True,
                                 interval: str = "1 minute", file_format: str = "parquet") -> StreamingQuery:
    """Keep the latest version of every billing line current as export files arrive, in any order.

    A batch writes only its own lines and now and then rewrites some buckets, so its work does not grow with the table.
    """
    lines = line_versions(arriving_files(spark, landing, BILLING_SCHEMA, file_format))
    return keep_latest(lines, table, checkpoint, LINE, VERSION, once, interval)


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, CURRENT_LINES_SCHEMA, LINE, VERSION)


MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

SWARMS_SCHEMA = ("VOLCAN string, start_time timestamp_ntz, end_time timestamp_ntz, event_count long, total_energy double, "
                 "peak_time timestamp_ntz")


def seismic_swarm_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, once: bool = True,
                         interval: str = "1 minute", file_format: str = "parquet") -> StreamingQuery:
    """Keep the list of seismic swarms current as events arrive.

    No watermark is set: an event that is months late may still complete, extend or join swarms.  The state is one row per
    burst of events.  Each task joins its own events into bursts before they are brought together by volcano, as most
    events may be at one volcano.
    """
    events = clean_event_rows(arriving_files(spark, landing, SEISMIC_SCHEMA, file_format))
    before = spark.conf.get(MERGE_EARLY, None)
    spark.conf.set(MERGE_EARLY, "true")
    try:  # a started query keeps the settings of its start
        return keep_snapshot(swarms(events), table, checkpoint, once, interval)
    finally:
        if before is None:
            spark.conf.unset(MERGE_EARLY)
        else:
            spark.conf.set(MERGE_EARLY, before)


def read_swarms(spark: SparkSession, table: str) -> DataFrame:
    return read_snapshot(spark, table, SWARMS_SCHEMA)


def billing_stream_fact_load(spark: SparkSession, landing: str, table: str, checkpoint: str, once: bool = True,
                             interval: str = "1 minute", file_format: str = "parquet") -> StreamingQuery:
    """Append cleaned consumption fact rows to ``table`` as billing export files arrive."""
    rows = fact_rows(arriving_files(spark, landing, BILLING_SCHEMA, file_format))
    return append_to_table(rows, table, checkpoint, once, interval)


def score_arriving_billing(spark: SparkSession, landing: str, table: str, checkpoint: str, saved: str, once: bool = True,
                           interval: str = "1 minute", file_format: str = "parquet") -> StreamingQuery:
    """Append billing lines with their predicted use to ``table`` as export files arrive.

    ``saved`` is the folder of a model kept by ``save_usage_model``.
    """
    lines = scorable_lines(arriving_files(spark, landing, BILLING_SCHEMA, file_format))
    return append_to_table(with_predicted_use(lines, saved), table, checkpoint, once, interval)
