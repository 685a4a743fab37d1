"""Current billing lines, and what they show: market shares, implausible readings and the energy to come.

Billing lines are re-issued with later cut-off dates; only the latest version of a line counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions import strip_unicode_space
from quipu.operators.forecast import YEAR, seasonal_forecast
from quipu.operators.group_quantiles import between, group_order_statistics
from quipu.operators.relational import latest_row_per_key
from quipu.plans.electricity import BILLING_FACT_SQL, fact_rows, read_billing_export
from quipu.session import run_folder
from quipu.sources.versions import replace_tables
from quipu.sources.written import checked_broadcast, written_once

LINE = ["MES_FACTURACION", "COD_EMPRESA", "COD_TARIFA", "COD_SIS_ELECTR"]
# What tells the latest version of a line, most important first; these are also all its other values.
VERSION = ["FECHA_CORTE", "FECHA_EMISION", "PROMEDIO_CONSUMO", "SUMINISTROS", "USO", "GRUPO"]


def line_versions(raw: DataFrame) -> DataFrame:
    """Every export row as a version of its billing line, cleaned."""
    # The cleaned fact columns and the two labels are computed from the same row.
    return fact_rows(raw.withColumns({c: strip_unicode_space(c) for c in ("USO", "GRUPO")}), ["GRUPO", "USO"])


def current_lines(raw: DataFrame) -> DataFrame:
    """The latest version of every billing line, all values from one row of the export.

    Nulls are equal in a line's identity and below every value in its version.
    """
    return latest_row_per_key(line_versions(raw), LINE, VERSION)


def company_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's yearly energy within a tariff use, its share and rank, and the market's concentration (the sum of
    squared shares: 10000 for a single supplier).  The windows hold one row per company."""
    lines = current_lines(read_billing_export(spark, tables_dir))
    energy = lines.groupBy(F.substring("MES_FACTURACION", 1, 4).alias("year"), "USO", "COD_EMPRESA").agg(
        F.sum(F.col("SUMINISTROS") * F.col("PROMEDIO_CONSUMO")).alias("energy"))
    market = Window.partitionBy("year", "USO")
    total = F.sum("energy").over(market)
    shares = energy.select("*", F.when(total != 0, 100 * F.col("energy") / total).otherwise(0.0).alias("share_pct"),
                           F.row_number().over(market.orderBy(F.desc("energy"), "COD_EMPRESA")).alias("market_rank"))
    return shares.withColumn("concentration", F.sum(F.col("share_pct") * F.col("share_pct")).over(market))


def consumption_outliers(fact: DataFrame, whiskers: float = 1.5) -> DataFrame:
    """Lines whose consumption lies far from what its company bills for its tariff, such as readings in a wrong unit.

    Within a company and tariff the logarithms of positive consumptions have quartiles; a line is an outlier when its
    logarithm lies more than ``whiskers`` interquartile ranges beyond them.  Multiplying all consumptions by a factor
    changes nothing.  ``direction`` is high or low, ``typical_consumption`` the median of the company and tariff.
    """
    group, value = ["COD_EMPRESA", "COD_TARIFA"], "PROMEDIO_CONSUMO"
    billed = fact.where(F.col(value) > 0)
    q1, q3 = between(0, F.log), between(2, F.log)
    usual = group_order_statistics(billed, group, value, [0.25, 0.5, 0.75]).select(
        *[F.col(c).alias(f"_{c}") for c in group], (q1 - whiskers * (q3 - q1)).alias("least"),
        (q3 + whiskers * (q3 - q1)).alias("most"), between(1).alias("typical_consumption"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    direction = F.when(F.log(value) < F.col("least"), "low").when(F.log(value) > F.col("most"), "high")
    return billed.join(checked_broadcast(usual), same[0] & same[1]).withColumn("direction", direction).where(
        "direction is not null").select(*fact.columns, "direction", "typical_consumption")


def billing_consumption_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing lines whose consumption is implausibly high or low for their company and tariff."""
    return consumption_outliers(fact_rows(read_billing_export(spark, tables_dir)))


FORECAST_SCHEMA = "USO string, month int, actual_energy double, last_year_energy double, forecast_energy double"


def _months_ahead(first: int, last: int, known_to: int):
    """Forecast the twelve months after ``known_to``, from the months up to then; months are counted from year 0."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        energy = np.zeros(max(last, known_to + YEAR) - first + 1)
        energy[rows["month"].to_numpy() - first] = rows["energy"].to_numpy()
        begins, ahead = rows["month"].min(), np.arange(known_to + 1, known_to + 1 + YEAR)
        if begins > known_to:
            ahead = ahead[:0]
        before = ahead - YEAR - first
        return pd.DataFrame({
            "USO": key[0], "month": ahead, "actual_energy": energy[ahead - first],
            "last_year_energy": np.where(before >= 0, energy[np.maximum(before, 0)], 0.0),
            "forecast_energy": seasonal_forecast(energy[begins - first:known_to + 1 - first])[:len(ahead)]})
    return run


def forecast_energy(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts of each use's monthly energy: for the last twelve known months, from those before, and for the next.

    ``lines`` are current billing lines; those without a real month are left out.  Only one figure for each use and month
    is ever brought together.  Both results have the columns of FORECAST_SCHEMA, with the month as ``yyyyMM``.
    """
    month = F.substring("MES_FACTURACION", 1, 4).cast("int") * YEAR + F.substring("MES_FACTURACION", 5, 2).cast("int") - 1
    energy = written_once(lines.where(F.col("MES_FACTURACION").rlike("^[0-9]{4}(0[1-9]|1[0-2])$")).groupBy(
        "USO", month.alias("month")).agg(F.sum(F.col("SUMINISTROS") * F.col("PROMEDIO_CONSUMO")).alias("energy")))
    first, last = energy.agg(F.min("month"), F.max("month")).first()
    first, last = first or 0, last or 0
    named = F.format_string("%04d%02d", F.floor(F.col("month") / YEAR), F.col("month") % YEAR + 1)
    tested, ahead = (energy.groupBy("USO").applyInPandas(_months_ahead(first, last, to), FORECAST_SCHEMA).withColumn(
        "month", named) for to in (last - YEAR, last))
    return tested, ahead


def forecast_energy_by_use(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test the forecast of each use's energy on the last twelve months, and write it for the next twelve.

    Writes the tables ``forecast`` (coming months) and ``errors`` (mean absolute error of the forecast, and of taking the
    month a year before, for each use) below the run folder.  Returns the tested months.
    """
    tested, ahead = forecast_energy(current_lines(read_billing_export(spark, tables_dir)))
    tested = written_once(tested)
    miss = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_energy")))
    replace_tables(run_folder(spark, "forecast_energy_by_use", output_dir), {
        "forecast": ahead.select("USO", "month", "last_year_energy", "forecast_energy"),
        "errors": tested.groupBy("USO").agg(miss("forecast_energy").alias("forecast_error"),
                                            miss("last_year_energy").alias("last_year_error"))})
    return tested


# Reference SQL (DuckDB) over a view ``power_billing`` of the raw export; used by the tests.
CURRENT_LINES_SQL = BILLING_FACT_SQL.replace("FROM power_billing", r"""
  , regexp_replace(GRUPO, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS GRUPO,
  regexp_replace(USO, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS USO
FROM power_billing
QUALIFY row_number() OVER (
  PARTITION BY MES_FACTURACION, regexp_replace(COD_EMPRESA, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
    COD_TARIFA, regexp_replace(COD_SIS_ELECTR, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
  ORDER BY FECHA_CORTE DESC NULLS LAST, FECHA_EMISION DESC NULLS LAST, coalesce(PROMEDIO_CONSUMO, 0) DESC,
    coalesce(SUMINISTROS, 0) DESC,
    regexp_replace(USO, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') DESC NULLS LAST,
    regexp_replace(GRUPO, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') DESC NULLS LAST) = 1
""")

COMPANY_MARKET_SHARE_SQL = f"""
WITH energies AS (
  SELECT substr(MES_FACTURACION, 1, 4) AS year, USO, COD_EMPRESA, sum(SUMINISTROS * PROMEDIO_CONSUMO) AS energy
  FROM ({CURRENT_LINES_SQL}) GROUP BY ALL),
shares AS (
  SELECT *, CASE WHEN sum(energy) OVER m = 0 THEN 0.0 ELSE 100 * energy / sum(energy) OVER m END AS share_pct,
    row_number() OVER (PARTITION BY year, USO ORDER BY energy DESC, COD_EMPRESA) AS market_rank
  FROM energies WINDOW m AS (PARTITION BY year, USO))
SELECT *, sum(share_pct * share_pct) OVER (PARTITION BY year, USO) AS concentration FROM shares
"""

BILLING_CONSUMPTION_OUTLIERS_SQL = f"""
WITH fact AS (SELECT * FROM ({BILLING_FACT_SQL}) WHERE PROMEDIO_CONSUMO > 0),
usual AS (
  SELECT COD_EMPRESA, COD_TARIFA, quantile_cont(ln(PROMEDIO_CONSUMO), 0.25) AS q1,
    quantile_cont(ln(PROMEDIO_CONSUMO), 0.75) AS q3, quantile_cont(PROMEDIO_CONSUMO, 0.5) AS typical_consumption
  FROM fact GROUP BY ALL)
SELECT fact.*, CASE WHEN ln(PROMEDIO_CONSUMO) < q1 THEN 'low' ELSE 'high' END AS direction, typical_consumption
FROM fact JOIN usual ON fact.COD_EMPRESA IS NOT DISTINCT FROM usual.COD_EMPRESA
  AND fact.COD_TARIFA IS NOT DISTINCT FROM usual.COD_TARIFA
WHERE ln(PROMEDIO_CONSUMO) < q1 - 1.5 * (q3 - q1) OR ln(PROMEDIO_CONSUMO) > q3 + 1.5 * (q3 - q1)
"""
