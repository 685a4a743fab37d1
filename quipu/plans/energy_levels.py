"""Months in which released or billed energy moved to a lastingly different level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.operators.segments import level_segments
from quipu.plans.electricity import read_billing_export
from quipu.plans.energy_market import current_lines
from quipu.plans.seismic import ENERGY, EVENT_TIME, clean_event_rows, read_seismic_export

YEAR = 12
SEGMENTS_SCHEMA = "source string, series string, first int, month_count int, mean_value double"


def _segments(rows: pd.DataFrame) -> pd.DataFrame:
    """The segments of one series of monthly values; months are counted from year 0, missing ones are 0."""
    begins = rows["month"].min()
    values = np.zeros(rows["month"].max() - begins + 1)
    values[rows["month"].to_numpy() - begins] = rows["value"].to_numpy()
    starts = level_segments(values)
    parts = np.split(values, starts[1:])
    return pd.DataFrame({"source": rows["source"].iloc[0], "series": rows["series"].iloc[0],
                         "first": [begins + s for s in starts], "month_count": [len(p) for p in parts],
                         "mean_value": [p.mean() for p in parts]})


def energy_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of steady monthly energy for each volcano and electricity company, with the change from the one before.

    Only one figure for each month of a series is ever brought together.
    """
    events = clean_event_rows(read_seismic_export(spark, tables_dir)).select(
        F.lit("seismic").alias("source"), F.col("VOLCAN").alias("series"),
        (F.year(EVENT_TIME) * YEAR + F.month(EVENT_TIME) - 1).alias("month"), F.col(ENERGY).alias("value"))
    billed = current_lines(read_billing_export(spark, tables_dir)).where(
        F.col("MES_FACTURACION").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")).select(
        F.lit("billing").alias("source"), F.col("COD_EMPRESA").alias("series"),
        (F.substring("MES_FACTURACION", 1, 4).cast("int") * YEAR + F.substring("MES_FACTURACION", 5, 2).cast("int")
         - 1).alias("month"), (F.col("SUMINISTROS") * F.col("PROMEDIO_CONSUMO")).alias("value"))
    monthly = events.unionByName(billed).groupBy("source", "series", "month").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    found = monthly.groupBy("source", "series").applyInPandas(_segments, SEGMENTS_SCHEMA)
    named = lambda m: F.format_string("%04d-%02d", F.floor(m / YEAR), m % YEAR + 1)
    before = F.lag("mean_value").over(Window.partitionBy("source", "series").orderBy("first"))
    return found.select(
        "source", "series", named(F.col("first")).alias("start_month"),
        named(F.col("first") + F.col("month_count") - 1).alias("end_month"), "month_count", "mean_value",
        F.when(before != 0, 100 * (F.col("mean_value") - before) / before).alias("change_pct"))
