"""Checks of the school census before it is loaded, and the outlook on retiring teachers."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.plans.schools import read_census
from quipu.session import run_folder
from quipu.sources.written import written_once

AGE_COLUMNS = ["docentes_25_menos_anios", "docentes_26_35_anios", "docentes_36_45_anios", "docentes_46_55_anios",
               "docentes_56_65_anios", "docentes_66_a_mas_anios"]
TOTAL = "docentes_total"
PARTS_OF_TOTAL = {
    "wrong_sex_total": ["docentes_hombres", "docentes_mujeres"],
    "wrong_contract_total": ["docentes_nombrados", "docentes_contratados"],
    "wrong_age_total": AGE_COLUMNS,
}
CHECKS = ["missing_value", *PARTS_OF_TOTAL, "conflicting_code"]


def _sum(columns: list[str | Column]) -> Column:
    return reduce(add, [F.col(c) if isinstance(c, str) else c for c in columns])


def checked_census(census: DataFrame) -> DataFrame:
    """Every census row with the result of each check, true where the row fails.

    A total is only checked when all its parts are known.  A code conflicts when it stands on rows that differ in any
    column; exact copies do not conflict.
    """
    counts = [c for c in census.columns if c.startswith("docentes_")]
    conflicts = census.distinct().groupBy("cod_mod").count().where("count > 1").select(
        F.col("cod_mod").alias("_code"), F.lit(True).alias("_conflict"))
    return census.join(conflicts, F.col("cod_mod").eqNullSafe(F.col("_code")), "left").select(
        *census.columns, reduce(or_, [F.col(c).isNull() for c in counts]).alias("missing_value"),
        *[F.coalesce(_sum(parts) != F.col(TOTAL), F.lit(False)).alias(name) for name, parts in PARTS_OF_TOTAL.items()],
        F.coalesce("_conflict", F.lit(False)).alias("conflicting_code"))


def validate_school_census(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write census rows that fail a check to the table ``quarantine``, with the results, and all others to
    ``accepted``; returns code and results of the rejected rows."""
    census = read_census(spark, tables_dir)
    checked = written_once(checked_census(census))
    rejected = reduce(or_, [F.col(c) for c in CHECKS])
    folder = run_folder(spark, "validate_school_census", output_dir)
    checked.where(rejected).write.parquet(f"{folder}/quarantine")
    checked.where(~rejected).select(*census.columns).write.parquet(f"{folder}/accepted")
    return spark.read.parquet(f"{folder}/quarantine").select("cod_mod", *CHECKS)


def teacher_retirement_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers aged 56 to 65 and older, and their share of all teachers, for the country and each department,
    province and district.  The census is read once; the upper levels are summed from the districts."""
    known = [F.coalesce(F.col(c), F.lit(0)) for c in AGE_COLUMNS]
    districts = read_census(spark, tables_dir).groupBy("dpto", "prov", "dist").agg(
        F.sum(_sum(known)).alias("t"), F.sum(known[-2]).alias("a"), F.sum(known[-1]).alias("b"))
    areas = districts.rollup("dpto", "prov", "dist").agg(
        F.grouping_id().alias("above"), F.sum("t").alias("teachers"), F.sum("a").alias("aged_56_65"),
        F.sum("b").alias("aged_66_plus"))
    level = (F.when(F.col("above") == 0, "district").when(F.col("above") == 1, "province")
             .when(F.col("above") == 3, "department").otherwise("country"))
    share = F.when(F.col("teachers") != 0, 100.0 * (F.col("aged_56_65") + F.col("aged_66_plus")) / F.col("teachers"))
    return areas.select(level.alias("level"), F.col("dpto").alias("departamento"), F.col("prov").alias("provincia"),
                        F.col("dist").alias("distrito"), "teachers", "aged_56_65", "aged_66_plus",
                        F.coalesce(share, F.lit(0.0)).alias("renewal_pct"))


# Reference SQL (DuckDB) over a view ``school_census`` of the raw census; used by the tests.
VALIDATE_SCHOOL_CENSUS_SQL = f"""
WITH codes AS (SELECT cod_mod, count(*) AS versions FROM (SELECT DISTINCT * FROM school_census) GROUP BY cod_mod),
checked AS (
  SELECT s.cod_mod,
    ({' + '.join(AGE_COLUMNS)} + docentes_hombres + docentes_mujeres + docentes_nombrados + docentes_contratados
      + docentes_total) IS NULL AS missing_value,
    coalesce(docentes_hombres + docentes_mujeres <> docentes_total, false) AS wrong_sex_total,
    coalesce(docentes_nombrados + docentes_contratados <> docentes_total, false) AS wrong_contract_total,
    coalesce({' + '.join(AGE_COLUMNS)} <> docentes_total, false) AS wrong_age_total,
    versions > 1 AS conflicting_code
  FROM school_census s JOIN codes c ON s.cod_mod IS NOT DISTINCT FROM c.cod_mod)
SELECT * FROM checked
WHERE missing_value OR wrong_sex_total OR wrong_contract_total OR wrong_age_total OR conflicting_code
"""

TEACHER_RETIREMENT_OUTLOOK_SQL = f"""
WITH areas AS (
  SELECT grouping(dpto, prov, dist) AS above, dpto, prov, dist,
    sum({' + '.join(f'coalesce({c}, 0)' for c in AGE_COLUMNS)})::BIGINT AS teachers,
    sum(coalesce(docentes_56_65_anios, 0))::BIGINT AS aged_56_65,
    sum(coalesce(docentes_66_a_mas_anios, 0))::BIGINT AS aged_66_plus
  FROM school_census GROUP BY ROLLUP (dpto, prov, dist))
SELECT CASE above WHEN 0 THEN 'district' WHEN 1 THEN 'province' WHEN 3 THEN 'department' ELSE 'country' END AS level,
  dpto AS departamento, prov AS provincia, dist AS distrito, teachers, aged_56_65, aged_66_plus,
  CASE WHEN teachers = 0 THEN 0.0 ELSE 100.0 * (aged_56_65 + aged_66_plus) / teachers END::DOUBLE AS renewal_pct
FROM areas
"""
