"""How billing changed with time: re-issued lines, and the names that companies bore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions import strip_unicode_space
from quipu.plans.electricity import read_billing_export
from quipu.plans.energy_market import CURRENT_LINES_SQL, LINE, VERSION, current_lines, line_versions
from quipu.session import run_folder
from quipu.sources.versions import replace_tables

COMPANY, MONTH, NAME = "COD_EMPRESA", "MES_FACTURACION", "RAZON_SOCIAL"
MEASURES = ["SUMINISTROS", "PROMEDIO_CONSUMO"]


def billing_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revised lines and the change in billed energy since first issue, per month and company.

    A line is revised when its first and its latest version differ in supplies or consumption.
    """
    version = F.struct(*VERSION)
    lines = line_versions(read_billing_export(spark, tables_dir)).groupBy(*LINE).agg(
        F.min(version).alias("first"), F.max(version).alias("latest"))
    revised = ~(F.struct(*[f"first.{m}" for m in MEASURES]) == F.struct(*[f"latest.{m}" for m in MEASURES]))
    energy = {v: F.col(f"{v}.SUMINISTROS") * F.col(f"{v}.PROMEDIO_CONSUMO") for v in ("first", "latest")}
    changes = lines.groupBy(MONTH, COMPANY).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(revised).alias("revised_count"),
        F.sum(energy["first"]).alias("first_energy"),
        F.sum(F.when(revised, energy["latest"] - energy["first"]).otherwise(0.0)).alias("energy_change"))
    return changes.withColumn("revision_pct", F.when(
        F.col("first_energy") != 0, 100 * F.col("energy_change") / F.col("first_energy")).otherwise(0.0))


def company_name_periods(raw: DataFrame) -> DataFrame:
    """The legal names of each company with their first and last month.

    A month's name is the one most of its rows bear, the lower by code point on ties.  A name that returns after another
    begins a new period.  The window holds one row per month of a company.
    """
    named = raw.select(strip_unicode_space(COMPANY).alias(COMPANY), MONTH, strip_unicode_space(NAME).alias(NAME))
    usual = named.groupBy(COMPANY, MONTH, NAME).agg((-F.count(F.lit(1))).alias("n")).groupBy(COMPANY, MONTH).agg(
        F.min(F.struct("n", NAME)).alias("usual")).select(COMPANY, MONTH, f"usual.{NAME}")
    months = Window.partitionBy(COMPANY).orderBy(MONTH)
    begins = (F.row_number().over(months) == 1) | ~F.col(NAME).eqNullSafe(F.lag(NAME).over(months))
    return usual.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(months)).groupBy(
        COMPANY, "period", NAME).agg(F.min(MONTH).alias("valid_from"), F.max(MONTH).alias("valid_to")).select(
        COMPANY, "valid_from", "valid_to", NAME)


def energy_by_company_name(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current billing lines and their energy under the legal name that the company bore at the time.

    Writes the names with their periods as the table ``company_names`` below the run folder.  Lines are summed by month
    before they meet the names, so the join is small.
    """
    raw = read_billing_export(spark, tables_dir)
    names = replace_tables(run_folder(spark, "energy_by_company_name", output_dir),
                           {"company_names": company_name_periods(raw)})["company_names"]
    billed = current_lines(raw).groupBy(F.col(COMPANY).alias("company"), F.col(MONTH).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("SUMINISTROS") * F.col("PROMEDIO_CONSUMO")).alias("energy"))
    at_the_time = (F.col(COMPANY) == F.col("company")) & F.col("month").between(F.col("valid_from"), F.col("valid_to"))
    return names.join(billed, at_the_time).groupBy(*names.columns).agg(
        F.sum("lines").alias("line_count"), F.sum("energy").alias("energy"))


# Reference SQL (DuckDB) over a view ``power_billing`` of the raw export; used by the tests.  First versions are the
# current ones under the reversed order.
_FIRST_LINES_SQL = CURRENT_LINES_SQL.replace(" DESC NULLS LAST", " ASC NULLS FIRST").replace(" DESC", " ASC")
BILLING_REVISIONS_SQL = f"""
WITH lines AS (
  SELECT l.MES_FACTURACION, l.COD_EMPRESA, f.SUMINISTROS * f.PROMEDIO_CONSUMO AS was,
    l.SUMINISTROS * l.PROMEDIO_CONSUMO AS is_now,
    l.SUMINISTROS <> f.SUMINISTROS OR l.PROMEDIO_CONSUMO <> f.PROMEDIO_CONSUMO AS revised
  FROM ({CURRENT_LINES_SQL}) l JOIN ({_FIRST_LINES_SQL}) f ON l.MES_FACTURACION = f.MES_FACTURACION
    AND l.COD_EMPRESA = f.COD_EMPRESA AND l.COD_TARIFA IS NOT DISTINCT FROM f.COD_TARIFA
    AND l.COD_SIS_ELECTR IS NOT DISTINCT FROM f.COD_SIS_ELECTR),
sums AS (
  SELECT MES_FACTURACION, COD_EMPRESA, count(*) AS line_count, count_if(revised)::BIGINT AS revised_count,
    sum(was) AS first_energy, sum(CASE WHEN revised THEN is_now - was ELSE 0.0 END) AS energy_change
  FROM lines GROUP BY ALL)
SELECT *, CASE WHEN first_energy = 0 THEN 0.0 ELSE 100 * energy_change / first_energy END AS revision_pct FROM sums
"""
