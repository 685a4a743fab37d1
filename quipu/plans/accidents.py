"""Police road-accident reports.

The raw export is a semicolon-separated file whose every field is text.
``clean_accidents`` repairs it without dropping rows: dates are parsed or left
null, departments are trimmed and upper-cased, victim counts and the hour fall
back to 0 when unreadable.  Every other job aggregates the cleaned rows; all of
them are single grouped aggregations with map-side partial results, so a
department holding a large share of the reports costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions import leading_hour, lenient_whole_number, trim_spaces_upper, yyyymmdd_to_date
from quipu.operators.sampling import bernoulli_sample, keyed_sample
from quipu.plans.common import publish_lines
from quipu.session import run_folder
from quipu.sources.csv import read_csv, write_csv
from quipu.sources.tables import ACCIDENTS_SCHEMA, ROAD_ACCIDENTS, read_table
from quipu.sources.text import template_line, write_lines
from quipu.sources.written import written_once

# Layouts of the written report lines; {column} is replaced by the column's value.
PAIR_LINE = "(({departamento},{modalidad}),{value})"
SAMPLE_LINE = "[{fecha_accidente},{departamento},{modalidad},{codigo_via},{km},{nro_fallecidos},{nro_heridos},{hora}]"
MODE_LINE = "({modalidad},{value})"
DEATH_RANGE_LINE = "{departamento}: de {min_deaths} a {max_deaths} fallecidos por accidente"
DEPARTMENT_LINE = "({departamento},{fatality_rate})"
HOUR_LINE = "({hora},{severity_index})"
INJURY_STATISTICS_LINES = [
    "Heridos por accidente",
    "media aritmética = {mean_injuries}",
    "desviación muestral = {stddev_injuries}",
    "rango = {min_injuries} a {max_injuries}",
    "valor central aproximado = {approx_median_injuries}",
]

DEATH_WEIGHT = 3          # severity index: one death weighs as three injuries
JULY = 7
SAMPLE_FRACTION = 0.1
NATIONAL_ROAD_MARK = "PE"  # national road codes contain PE (PE-1N, pe-22)


def read_accident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw reports from the Parquet table, every column as text."""
    return read_table(spark, tables_dir, ROAD_ACCIDENTS)


def read_accident_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw reports from semicolon-separated files with a header, every column as text."""
    return read_csv(spark, path, schema=ACCIDENTS_SCHEMA, sep=";")


def clean_accident_rows(raw: DataFrame) -> DataFrame:
    """Typed rows, one per report; nothing is dropped."""
    return raw.select(
        yyyymmdd_to_date("FECHA").alias("fecha_accidente"),
        trim_spaces_upper("DEPARTAMENTO").alias("departamento"),
        F.col("MODALIDAD").alias("modalidad"),
        F.col("CODIGO_VIA").alias("codigo_via"),
        F.col("KILOMETRO").alias("km"),
        lenient_whole_number("FALLECIDOS").alias("nro_fallecidos"),
        lenient_whole_number("HERIDOS").alias("nro_heridos"),
        leading_hour("HORA").alias("hora"),
    )


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_accident_rows(read_accident_reports(spark, tables_dir))


def clean_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned accident reports: date, upper-case department, whole victim counts and hour."""
    return _clean(spark, tables_dir)


def department_mode_totals(clean: DataFrame) -> DataFrame:
    """Accidents, deaths and injuries per (department, mode), nulls forming their own groups."""
    return clean.groupBy("departamento", "modalidad").agg(
        F.count(F.lit(1)).alias("accident_count"),
        F.sum("nro_fallecidos").cast("bigint").alias("total_deaths"),
        F.sum("nro_heridos").cast("bigint").alias("total_injuries"))


def _pair_report(spark, tables_dir, job, measure, output_dir):
    totals = department_mode_totals(_clean(spark, tables_dir)).select("departamento", "modalidad", measure)
    return publish_lines(totals, job, template_line(PAIR_LINE.replace("{value}", "{" + measure + "}")), output_dir)


def deaths_by_department_mode(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Total deaths per department and accident mode; one text line per pair."""
    return _pair_report(spark, tables_dir, "deaths_by_department_mode", "total_deaths", output_dir)


def injuries_by_department_mode(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Total injured per department and accident mode; one text line per pair."""
    return _pair_report(spark, tables_dir, "injuries_by_department_mode", "total_injuries", output_dir)


def accidents_by_department_mode(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Number of accidents per department and accident mode; one text line per pair."""
    return _pair_report(spark, tables_dir, "accidents_by_department_mode", "accident_count", output_dir)


def july_accident_sample(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         fraction: float = SAMPLE_FRACTION, seed: int | None = None,
                         key: list[str] | None = None, month: int = JULY) -> DataFrame:
    """A one-in-ten Bernoulli sample of the reports, keeping those dated in July (``month``) of any year.

    Filtering on the month first and sampling second keeps exactly the same
    distribution (each July row survives with probability ``fraction``) while
    drawing only for July rows.  No seed is fixed unless one is given.  With
    ``key`` (columns identifying a report) the draw is a hash of the key and
    the seed instead, so the same reports are sampled on every run.
    """
    clean = _clean(spark, tables_dir)
    july = clean.where(F.month("fecha_accidente") == month)
    drawn = keyed_sample(july, fraction, key, seed or 0) if key else bernoulli_sample(july, fraction, seed)
    sample = written_once(drawn)
    folder = run_folder(spark, "july_accident_sample", output_dir)
    write_lines(sample, f"{folder}/lines", template_line(SAMPLE_LINE))
    return sample


def modes_on_national_roads(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            mark: str = NATIONAL_ROAD_MARK) -> DataFrame:
    """Accidents per mode on roads whose code contains ``mark`` in any letter case, most frequent first."""
    clean = _clean(spark, tables_dir)
    on_road = clean.where(F.upper("codigo_via").contains(mark.upper()))
    counts = on_road.groupBy("modalidad").agg(F.count(F.lit(1)).alias("accident_count"))
    ranked = counts.orderBy(F.col("accident_count").desc(), F.col("modalidad").asc())
    return publish_lines(ranked, "modes_on_national_roads",
                         template_line(MODE_LINE.replace("{value}", "{accident_count}")), output_dir)


def death_range_by_department(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Largest and smallest deaths in one accident per department, alphabetical (nulls first)."""
    clean = _clean(spark, tables_dir)
    ranges = (clean.groupBy("departamento")
              .agg(F.max("nro_fallecidos").alias("max_deaths"), F.min("nro_fallecidos").alias("min_deaths"))
              .orderBy(F.col("departamento").asc_nulls_first()))
    return publish_lines(ranges, "death_range_by_department", template_line(DEATH_RANGE_LINE), output_dir)


def injury_statistics(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      relative_error: float = 0.01) -> DataFrame:
    """Mean, sample deviation, max, min and an approximate median (rank error ``relative_error``) of injuries."""
    clean = _clean(spark, tables_dir)
    h = F.col("nro_heridos")
    stats = clean.agg(
        F.avg(h).alias("mean_injuries"), F.stddev_samp(h).alias("stddev_injuries"),
        F.max(h).alias("max_injuries"), F.min(h).alias("min_injuries"),
        F.percentile_approx(h, 0.5, int(round(1 / relative_error))).cast("int").alias("approx_median_injuries"))
    line = F.concat_ws("\n", *[template_line(text) for text in INJURY_STATISTICS_LINES])
    return publish_lines(stats, "injury_statistics", line, output_dir)


def _fatality_rate() -> F.Column:
    victims = F.col("nro_fallecidos") + F.col("nro_heridos")
    return F.avg(F.when(victims > 0, F.col("nro_fallecidos") / victims).otherwise(F.lit(0.0)))


def fatality_rate_by_department(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean per-accident share of victims who died, per department, highest first (victimless accidents count as 0).

    Published as text lines and as a CSV with a header.
    """
    clean = _clean(spark, tables_dir)
    rates = (clean.groupBy("departamento").agg(_fatality_rate().alias("fatality_rate"))
             .withColumn("fatality_pct", F.col("fatality_rate") * 100.0)
             .orderBy(F.col("fatality_rate").desc(), F.col("departamento").asc_nulls_first()))
    folder = run_folder(spark, "fatality_rate_by_department", output_dir)
    kept = publish_lines(rates, "fatality_rate_by_department", template_line(DEPARTMENT_LINE), f"{folder}/text")
    write_csv(kept, f"{folder}/csv", single_file=True)
    return kept


def injuries_per_accident_by_mode(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Injured per accident for each mode, highest first."""
    clean = _clean(spark, tables_dir)
    rates = (clean.groupBy("modalidad").agg(F.avg(F.col("nro_heridos").cast("double")).alias("injuries_per_accident"))
             .orderBy(F.col("injuries_per_accident").desc(), F.col("modalidad").asc_nulls_first()))
    return publish_lines(rates, "injuries_per_accident_by_mode",
                         template_line(MODE_LINE.replace("{value}", "{injuries_per_accident}")), output_dir)


def severity_by_hour(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     death_weight: int = DEATH_WEIGHT) -> DataFrame:
    """Mean of ``death_weight`` x deaths + injuries per hour of the day, in hour order."""
    clean = _clean(spark, tables_dir)
    index = (F.col("nro_fallecidos") * death_weight + F.col("nro_heridos")).cast("double")
    by_hour = clean.groupBy("hora").agg(F.avg(index).alias("severity_index")).orderBy("hora")
    return publish_lines(by_hour, "severity_by_hour", template_line(HOUR_LINE), output_dir)


def accident_department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: accidents, deaths, injuries, death range and fatality rate, in one aggregation."""
    clean = _clean(spark, tables_dir)
    return clean.groupBy("departamento").agg(
        F.count(F.lit(1)).alias("accident_count"),
        F.sum("nro_fallecidos").cast("bigint").alias("total_deaths"),
        F.sum("nro_heridos").cast("bigint").alias("total_injuries"),
        F.max("nro_fallecidos").alias("max_deaths"),
        F.min("nro_fallecidos").alias("min_deaths"),
        _fatality_rate().alias("fatality_rate"))


# Reference SQL (DuckDB) over a view ``road_accidents`` of the raw export; used by the tests.
CLEAN_ACCIDENTS_SQL = """
SELECT
  CASE WHEN regexp_full_match(FECHA, '[0-9]{8}') THEN try_strptime(FECHA, '%Y%m%d')::DATE END AS fecha_accidente,
  upper(trim(DEPARTAMENTO, ' ')) AS departamento,
  MODALIDAD AS modalidad, CODIGO_VIA AS codigo_via, KILOMETRO AS km,
  coalesce(TRY_CAST(trunc(TRY_CAST(trim(FALLECIDOS, ' ') AS DOUBLE)) AS INTEGER), 0) AS nro_fallecidos,
  coalesce(TRY_CAST(trunc(TRY_CAST(trim(HERIDOS, ' ') AS DOUBLE)) AS INTEGER), 0) AS nro_heridos,
  coalesce(TRY_CAST(substr(HORA, 1, 2) AS INTEGER), 0) AS hora
FROM road_accidents
"""

DEATHS_BY_DEPARTMENT_MODE_SQL = f"""
SELECT departamento, modalidad, sum(nro_fallecidos)::BIGINT AS total_deaths
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL
"""

INJURIES_BY_DEPARTMENT_MODE_SQL = f"""
SELECT departamento, modalidad, sum(nro_heridos)::BIGINT AS total_injuries
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL
"""

ACCIDENTS_BY_DEPARTMENT_MODE_SQL = f"""
SELECT departamento, modalidad, count(*)::BIGINT AS accident_count
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL
"""

MODES_ON_NATIONAL_ROADS_SQL = f"""
SELECT modalidad, count(*)::BIGINT AS accident_count
FROM ({CLEAN_ACCIDENTS_SQL}) WHERE upper(codigo_via) LIKE '%PE%'
GROUP BY ALL ORDER BY accident_count DESC
"""

DEATH_RANGE_BY_DEPARTMENT_SQL = f"""
SELECT departamento, max(nro_fallecidos) AS max_deaths, min(nro_fallecidos) AS min_deaths
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL ORDER BY departamento NULLS FIRST
"""

FATALITY_RATE_BY_DEPARTMENT_SQL = f"""
SELECT departamento,
  avg(CASE WHEN nro_fallecidos + nro_heridos > 0 THEN nro_fallecidos / (nro_fallecidos + nro_heridos) ELSE 0.0 END)
    AS fatality_rate,
  100.0 * avg(CASE WHEN nro_fallecidos + nro_heridos > 0
                   THEN nro_fallecidos / (nro_fallecidos + nro_heridos) ELSE 0.0 END) AS fatality_pct
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL ORDER BY fatality_rate DESC
"""

INJURIES_PER_ACCIDENT_BY_MODE_SQL = f"""
SELECT modalidad, avg(nro_heridos)::DOUBLE AS injuries_per_accident
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL ORDER BY injuries_per_accident DESC
"""

SEVERITY_BY_HOUR_SQL = f"""
SELECT hora, avg(3 * nro_fallecidos + nro_heridos)::DOUBLE AS severity_index
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL ORDER BY hora
"""

ACCIDENT_DEPARTMENT_SUMMARY_SQL = f"""
SELECT departamento, count(*)::BIGINT AS accident_count, sum(nro_fallecidos)::BIGINT AS total_deaths,
  sum(nro_heridos)::BIGINT AS total_injuries, max(nro_fallecidos) AS max_deaths, min(nro_fallecidos) AS min_deaths,
  avg(CASE WHEN nro_fallecidos + nro_heridos > 0 THEN nro_fallecidos / (nro_fallecidos + nro_heridos) ELSE 0.0 END)
    AS fatality_rate
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL
"""

DEPARTMENT_MODE_TOTALS_SQL = f"""
SELECT departamento, modalidad, count(*)::BIGINT AS accident_count, sum(nro_fallecidos)::BIGINT AS total_deaths,
  sum(nro_heridos)::BIGINT AS total_injuries
FROM ({CLEAN_ACCIDENTS_SQL}) GROUP BY ALL
"""
