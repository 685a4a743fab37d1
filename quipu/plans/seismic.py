"""The volcano seismic catalogue.

The raw export stores the event date and time as digits (``yyyyMMdd`` and an
``HHmmss`` whose leading zeros were lost).  ``clean_event_rows`` joins them into
one zone-less timestamp and drops rows without a valid one; duplicates and
outliers stay.  The analyses are grouped aggregations over the cleaned events:
time-series totals (per month, per day), per-type summaries, box-plot figures,
a closed-form regression and Gaussian class parameters.  The single-value
statistics (mean, exact median, deviation) are global aggregations; the exact
median uses the distributed bracket refinement of
``quipu.operators.quantiles`` rather than gathering the column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quipu.functions import event_timestamp_from_numbers, month_text, previous_month_text, yyyymmdd_to_date
from quipu.operators.models import gaussian_class_profile, ols_two_features
from quipu.operators.profiling import count_duplicate_rows, describe_numeric, outlier_summary, profile_columns
from quipu.operators.quantiles import exact_percentiles
from quipu.operators.timeseries import (annual_day_classes, classify_days, growth_ranking, totals_by_period,
                                        with_previous_period)
from quipu.plans.common import publish_lines
from quipu.session import run_folder
from quipu.sources.csv import write_csv
from quipu.sources.tables import SEISMIC_EVENTS, read_table
from quipu.sources.text import field, write_lines
from quipu.sources.written import written_once

FREQUENCY, DURATION, ENERGY = "FRECUENCIA_PRINCIPAL", "DURACION", "ENERGIA"
EVENT_TIME = "DATETIME_UTC"

# Main-frequency band edges in Hz: below 3 is low, below 6 middle, else high.
BAND_EDGES = (3.0, 6.0)
BAND_NAMES = ("Baja", "Media", "Alta")

# Layouts of the written report lines (printf-style fields, filled in order).
MEAN_LINE = "duración media (s): %s"
MEDIAN_LINE = "duración central (s): %s"
STDDEV_LINE = "desviación poblacional de la duración (s): %s"
MONTH_TOTAL_LINE = "%s;%s"
MONTH_PAIR_LINE = "%s;%s;mes previo %s"
GROWTH_RANK_LINE = "%s;puesto %d;variación %.2f %%"
BAND_LINE = "%s;banda %s;energía media %.6f;%d eventos"
OLS_LINES = ("energía estimada = %.6f + %.6f x frecuencia + %.6f x duración (%d eventos)\n"
             "medias: frecuencia %.2f, duración %.2f, energía %.6f")
PROFILE_LINE = ("%s: %d eventos, peso %.4f; frecuencia %.2f ± %.2f; duración %.2f ± %.2f; "
                "energía %.6f ± %.6f")
RULE_LINE = "%s: típico con frecuencia %.2f y duración %.2f; clase %s"

NUMERIC_RAW_COLUMNS = ["FECHA_UTC", "HORA_UTC", "FECHA_CORTE", "ANIO", FREQUENCY, DURATION, ENERGY]

CLEAN_COLUMNS = ["FECHA_CORTE", EVENT_TIME, "UBIGEO", "ANIO", "DEPARTAMENTO", "PROVINCIA", "TIPO", FREQUENCY,
                 DURATION, ENERGY, "VOLCAN"]


def read_seismic_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalogue with its declared schema."""
    return read_table(spark, tables_dir, SEISMIC_EVENTS)


def clean_event_rows(raw: DataFrame) -> DataFrame:
    """One row per raw row with a valid event time; the cut-off date is parsed (null when impossible)."""
    stamped = raw.select(
        yyyymmdd_to_date("FECHA_CORTE").alias("FECHA_CORTE"),
        event_timestamp_from_numbers("FECHA_UTC", "HORA_UTC").alias(EVENT_TIME),
        *CLEAN_COLUMNS[2:])
    return stamped.where(F.col(EVENT_TIME).isNotNull())


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_event_rows(read_seismic_export(spark, tables_dir))


def clean_seismic_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         partition_by: list[str] | None = None) -> DataFrame:
    """Clean the catalogue and write it as CSV with a header; returns the cleaned events.

    ``partition_by`` (for example ``["ANIO"]``) writes one folder per value, so
    later time-bounded reads skip the other years.
    """
    events = _events(spark, tables_dir)
    write_csv(events, run_folder(spark, "clean_seismic_events", output_dir), partition_by=partition_by)
    return events


def profile_seismic_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, present and missing values of every raw column."""
    return profile_columns(read_seismic_export(spark, tables_dir))


def profile_clean_seismic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, present and missing values of every column of the cleaned events (the check after cleaning)."""
    return profile_columns(_events(spark, tables_dir))


def describe_seismic_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of every numeric raw column."""
    return describe_numeric(read_seismic_export(spark, tables_dir), NUMERIC_RAW_COLUMNS)


def count_duplicate_seismic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and how many repeat an earlier row exactly."""
    return count_duplicate_rows(read_seismic_export(spark, tables_dir))


def seismic_outlier_summary(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Box-plot figures of frequency, duration and energy of the cleaned events (whiskers at ``k`` IQR)."""
    return outlier_summary(_events(spark, tables_dir), [FREQUENCY, DURATION, ENERGY], k)


def _single_value(spark, value: float | None, name: str, job: str, layout: str, output_dir) -> DataFrame:
    rows = [] if value is None else [(float(value),)]
    result = spark.createDataFrame(rows, T.StructType([T.StructField(name, T.DoubleType())]))
    return publish_lines(result, job, F.format_string(layout, field(name)), output_dir)


def mean_event_duration(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean duration of the cleaned events; no row when no event has a duration."""
    stats = _events(spark, tables_dir).agg(F.count(DURATION).alias("n"), F.avg(DURATION).alias("mean_duration"))
    result = stats.where(F.col("n") > 0).select("mean_duration")
    return publish_lines(result, "mean_event_duration", F.format_string(MEAN_LINE, field("mean_duration")), output_dir)


def median_event_duration(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exact median duration of the cleaned events (mean of the two middle values for an even count)."""
    median = exact_percentiles(_events(spark, tables_dir), [DURATION], [0.5])[DURATION][0]
    return _single_value(spark, median, "median_duration", "median_event_duration", MEDIAN_LINE, output_dir)


def stddev_event_duration(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Population standard deviation of the cleaned events' durations."""
    stats = _events(spark, tables_dir).agg(F.count(DURATION).alias("n"),
                                           F.stddev_pop(DURATION).alias("stddev_duration"))
    result = stats.where(F.col("n") > 0).select("stddev_duration")
    return publish_lines(result, "stddev_event_duration", F.format_string(STDDEV_LINE, field("stddev_duration")),
                         output_dir)


def _monthly_totals(events: DataFrame) -> DataFrame:
    return totals_by_period(events, month_text(EVENT_TIME), ENERGY, "month", "total_energy")


def monthly_energy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total energy per calendar month (``yyyy-MM``), months without energy absent."""
    return _monthly_totals(_events(spark, tables_dir))


def monthly_energy_growth_rank(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Months ranked by energy growth over the immediately preceding calendar month.

    Writes three text reports: month totals, (month, previous) pairs and the ranking.
    """
    totals = written_once(_monthly_totals(_events(spark, tables_dir)))
    pairs = with_previous_period(totals, "month", "total_energy", previous_month_text("month", "yyyy-MM"))
    ranked = growth_ranking(pairs, "month", "total_energy").orderBy("rank")
    folder = run_folder(spark, "monthly_energy_growth_rank", output_dir)
    write_lines(totals.orderBy("month"), f"{folder}/totals",
                F.format_string(MONTH_TOTAL_LINE, F.col("month"), field("total_energy")), single_file=True)
    write_lines(pairs.orderBy("month"), f"{folder}/pairs",
                F.format_string(MONTH_PAIR_LINE, F.col("month"), field("total_energy"), field("previous_total")),
                single_file=True)
    # Growth is shown rounded half-to-even to two decimals; the ranking uses the unrounded value.
    line = F.format_string(GROWTH_RANK_LINE, F.col("month"), F.col("rank"), F.bround("growth_pct", 2))
    result = ranked.select("month", "total_energy", "previous_total", "growth_pct", F.col("rank").cast("int"))
    return publish_lines(result, "monthly_energy_growth_rank", line, f"{folder}/ranking")


def frequency_band(frequency: str = FREQUENCY, edges: tuple[float, float] = BAND_EDGES) -> F.Column:
    low, high = edges
    return (F.when(F.col(frequency) < low, BAND_NAMES[0]).when(F.col(frequency) < high, BAND_NAMES[1])
            .otherwise(BAND_NAMES[2]))


def energy_by_frequency_band(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             edges: tuple[float, float] = BAND_EDGES) -> DataFrame:
    """Mean energy (6 decimals, 0 when no energy) and energy count per (type, frequency band)."""
    events = _events(spark, tables_dir).where(F.col(FREQUENCY).isNotNull())
    grouped = events.groupBy("TIPO", frequency_band(FREQUENCY, edges).alias("band")).agg(
        F.avg(ENERGY).alias("mean"), F.count(ENERGY).alias("energy_count"))
    result = grouped.select("TIPO", "band", F.coalesce(F.round("mean", 6), F.lit(0.0)).alias("mean_energy"),
                            "energy_count")
    line = F.format_string(BAND_LINE, field("TIPO"), F.col("band"), F.col("mean_energy"), F.col("energy_count"))
    return publish_lines(result, "energy_by_frequency_band", line, output_dir)


def _duration_by_type_month(events: DataFrame) -> DataFrame:
    grouped = (events.where(F.col(DURATION).isNotNull())
               .groupBy("TIPO", F.month(EVENT_TIME).alias("month"))
               .agg(F.sum(DURATION).alias("total_duration"), F.count(F.lit(1)).alias("event_count")))
    return grouped.withColumn("mean_duration", F.round(F.col("total_duration") / F.col("event_count"), 2))


def duration_by_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, count and mean (2 decimals) duration per event type and month of the year, years pooled."""
    return _duration_by_type_month(_events(spark, tables_dir))


def peak_duration_month_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, the month with the highest rounded mean duration (earliest on ties) and the event count."""
    per_month = _duration_by_type_month(_events(spark, tables_dir))
    candidate = F.when(F.col("mean_duration") > 0,
                       F.struct((-F.col("mean_duration")).alias("neg_mean"), F.col("month").alias("month")))
    best = per_month.groupBy("TIPO").agg(F.min(candidate).alias("best"),
                                         F.sum("event_count").cast("bigint").alias("event_count"))
    return best.select("TIPO", F.col("best.month").alias("peak_month"),
                       F.coalesce(-F.col("best.neg_mean"), F.lit(0.0)).alias("peak_mean_duration"), "event_count")


def _daily_totals(events: DataFrame) -> DataFrame:
    return totals_by_period(events, F.to_date(EVENT_TIME), ENERGY, "day", "total_energy")


def daily_energy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total energy per calendar day with events."""
    return _daily_totals(_events(spark, tables_dir))


def energy_day_classes(spark: SparkSession, tables_dir: str, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Per year: high (at least ``high`` x the year's mean daily energy), medium (at least ``low`` x)
    and low energy days."""
    return annual_day_classes(_daily_totals(_events(spark, tables_dir)), high=high, low=low)


def energy_day_class_by_day(spark: SparkSession, tables_dir: str, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Every day with events: its total energy, its year's mean daily energy and its class
    (high, medium or low), the per-day view behind ``energy_day_classes``."""
    return classify_days(_daily_totals(_events(spark, tables_dir)), high=high, low=low)


def energy_ols_fit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Least squares of energy on main frequency and duration over the cleaned events; writes the equation."""
    fit = ols_two_features(_events(spark, tables_dir), ENERGY, FREQUENCY, DURATION)
    line = F.format_string(OLS_LINES, "intercept", "coef_frequency", "coef_duration", "n", "mean_frequency",
                           "mean_duration", "mean_energy")
    return publish_lines(fit, "energy_ols_fit", line, output_dir)


def event_type_gaussian_profile(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per event type: size, prior and mean / population deviation of frequency, duration and energy.

    Writes one text line per type, and beside it one rule sentence per type.
    """
    profile = gaussian_class_profile(_events(spark, tables_dir), "TIPO",
                                     {"frequency": FREQUENCY, "duration": DURATION, "energy": ENERGY})
    folder = run_folder(spark, "event_type_gaussian_profile", output_dir)
    line = F.format_string(PROFILE_LINE, "TIPO", "n", "prior", "mean_frequency", "std_frequency", "mean_duration",
                           "std_duration", "mean_energy", "std_energy")
    kept = publish_lines(profile, "event_type_gaussian_profile", line, f"{folder}/profile")
    # A readable rule per type, built from its two mean features, in a file of its own.
    rule = F.format_string(RULE_LINE, "TIPO", "mean_frequency", "mean_duration", "TIPO")
    write_lines(kept, f"{folder}/rules", rule, single_file=True)
    return kept


# Reference SQL (DuckDB) over a view ``seismic_events`` of the raw catalogue; used by the tests.
CLEAN_SEISMIC_EVENTS_SQL = """
SELECT
  CASE WHEN regexp_full_match(FECHA_CORTE::VARCHAR, '[0-9]{8}')
       THEN try_strptime(FECHA_CORTE::VARCHAR, '%Y%m%d')::DATE END AS FECHA_CORTE,
  try_strptime(FECHA_UTC::VARCHAR || lpad(HORA_UTC::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS DATETIME_UTC,
  UBIGEO, ANIO, DEPARTAMENTO, PROVINCIA, TIPO, FRECUENCIA_PRINCIPAL, DURACION, ENERGIA, VOLCAN
FROM seismic_events
WHERE regexp_full_match(FECHA_UTC::VARCHAR, '[0-9]{8}') AND regexp_full_match(HORA_UTC::VARCHAR, '[0-9]{1,6}')
  AND try_strptime(FECHA_UTC::VARCHAR || lpad(HORA_UTC::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') IS NOT NULL
"""

MEAN_EVENT_DURATION_SQL = f"""
SELECT avg(DURACION) AS mean_duration FROM ({CLEAN_SEISMIC_EVENTS_SQL}) HAVING count(DURACION) > 0
"""

MEDIAN_EVENT_DURATION_SQL = f"""
SELECT quantile_cont(DURACION, 0.5) AS median_duration FROM ({CLEAN_SEISMIC_EVENTS_SQL})
HAVING count(DURACION) > 0
"""

STDDEV_EVENT_DURATION_SQL = f"""
SELECT stddev_pop(DURACION) AS stddev_duration FROM ({CLEAN_SEISMIC_EVENTS_SQL}) HAVING count(DURACION) > 0
"""

MONTHLY_ENERGY_TOTALS_SQL = f"""
SELECT strftime(DATETIME_UTC, '%Y-%m') AS month, sum(ENERGIA) AS total_energy
FROM ({CLEAN_SEISMIC_EVENTS_SQL}) WHERE ENERGIA IS NOT NULL GROUP BY 1
"""

MONTHLY_ENERGY_GROWTH_RANK_SQL = f"""
WITH totals AS ({MONTHLY_ENERGY_TOTALS_SQL}),
pairs AS (
  SELECT c.month, c.total_energy, p.total_energy AS previous_total,
    CASE WHEN p.total_energy > 0 THEN (c.total_energy - p.total_energy) / p.total_energy * 100 ELSE 0 END
      AS growth_pct
  FROM totals c JOIN totals p
    ON p.month = strftime(try_strptime(c.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m'))
SELECT month, total_energy, previous_total, growth_pct,
  (row_number() OVER (ORDER BY growth_pct DESC, month))::INTEGER AS rank
FROM pairs ORDER BY rank
"""

ENERGY_BY_FREQUENCY_BAND_SQL = f"""
SELECT TIPO,
  CASE WHEN FRECUENCIA_PRINCIPAL < 3 THEN 'Baja' WHEN FRECUENCIA_PRINCIPAL < 6 THEN 'Media' ELSE 'Alta' END AS band,
  coalesce(round(avg(ENERGIA), 6), 0.0) AS mean_energy, count(ENERGIA)::BIGINT AS energy_count
FROM ({CLEAN_SEISMIC_EVENTS_SQL}) WHERE FRECUENCIA_PRINCIPAL IS NOT NULL GROUP BY ALL
"""

DURATION_BY_TYPE_MONTH_SQL = f"""
SELECT TIPO, month(DATETIME_UTC)::INTEGER AS month, sum(DURACION) AS total_duration,
  count(*)::BIGINT AS event_count, round(sum(DURACION) / count(*), 2) AS mean_duration
FROM ({CLEAN_SEISMIC_EVENTS_SQL}) WHERE DURACION IS NOT NULL GROUP BY ALL
"""

PEAK_DURATION_MONTH_BY_TYPE_SQL = f"""
SELECT TIPO, arg_min(month, (-mean_duration, month)) FILTER (WHERE mean_duration > 0) AS peak_month,
  coalesce(max(mean_duration) FILTER (WHERE mean_duration > 0), 0.0) AS peak_mean_duration,
  sum(event_count)::BIGINT AS event_count
FROM ({DURATION_BY_TYPE_MONTH_SQL}) GROUP BY TIPO
"""

DAILY_ENERGY_TOTALS_SQL = f"""
SELECT DATETIME_UTC::DATE AS day, sum(ENERGIA) AS total_energy
FROM ({CLEAN_SEISMIC_EVENTS_SQL}) WHERE ENERGIA IS NOT NULL GROUP BY 1
"""

ENERGY_DAY_CLASSES_SQL = f"""
WITH daily AS ({DAILY_ENERGY_TOTALS_SQL}),
years AS (SELECT year(day) AS year, avg(total_energy) AS mean_daily_energy FROM daily GROUP BY 1)
SELECT y.year::INTEGER AS year, count(*)::BIGINT AS day_count, y.mean_daily_energy,
  1.5 * y.mean_daily_energy AS high_threshold,
  count(*) FILTER (WHERE total_energy >= 1.5 * y.mean_daily_energy)::BIGINT AS high_days,
  count(*) FILTER (WHERE total_energy < 1.5 * y.mean_daily_energy
                   AND total_energy >= 0.5 * y.mean_daily_energy)::BIGINT AS medium_days,
  count(*) FILTER (WHERE total_energy < 0.5 * y.mean_daily_energy)::BIGINT AS low_days
FROM daily d JOIN years y ON year(d.day) = y.year GROUP BY y.year, y.mean_daily_energy
"""

ENERGY_DAY_CLASS_BY_DAY_SQL = f"""
WITH daily AS ({DAILY_ENERGY_TOTALS_SQL}),
years AS (SELECT year(day) AS year, avg(total_energy) AS mean_daily_energy FROM daily GROUP BY 1)
SELECT d.day, y.year::INTEGER AS year, d.total_energy, y.mean_daily_energy,
  CASE WHEN d.total_energy >= 1.5 * y.mean_daily_energy THEN 'high'
       WHEN d.total_energy >= 0.5 * y.mean_daily_energy THEN 'medium' ELSE 'low' END AS day_class
FROM daily d JOIN years y ON year(d.day) = y.year
"""

EVENT_TYPE_GAUSSIAN_PROFILE_SQL = f"""
SELECT TIPO, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS prior,
  avg(FRECUENCIA_PRINCIPAL) AS mean_frequency, stddev_pop(FRECUENCIA_PRINCIPAL) AS std_frequency,
  avg(DURACION) AS mean_duration, stddev_pop(DURACION) AS std_duration,
  avg(ENERGIA) AS mean_energy, stddev_pop(ENERGIA) AS std_energy
FROM ({CLEAN_SEISMIC_EVENTS_SQL})
WHERE FRECUENCIA_PRINCIPAL IS NOT NULL AND DURACION IS NOT NULL AND ENERGIA IS NOT NULL
GROUP BY TIPO
"""

COUNT_DUPLICATE_SEISMIC_ROWS_SQL = """
SELECT sum(n)::BIGINT AS total_rows, sum(n - 1)::BIGINT AS duplicate_rows
FROM (SELECT count(*) AS n FROM seismic_events
      GROUP BY FECHA_UTC, HORA_UTC, FECHA_CORTE, UBIGEO, ANIO, DEPARTAMENTO, PROVINCIA, TIPO,
               FRECUENCIA_PRINCIPAL, DURACION, ENERGIA, VOLCAN)
"""

DESCRIBE_SEISMIC_MEASURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS value_count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c})::DOUBLE AS min,
  quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
  quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM seismic_events"""
    for c in NUMERIC_RAW_COLUMNS)

SEISMIC_OUTLIER_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v)::BIGINT AS value_count, any_value(q1) AS q1, any_value(q3) AS q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outlier_count
FROM (SELECT {c} AS v, quantile_cont({c}, 0.25) OVER () AS q1, quantile_cont({c}, 0.75) OVER () AS q3
      FROM ({CLEAN_SEISMIC_EVENTS_SQL}) WHERE {c} IS NOT NULL)"""
    for c in (FREQUENCY, DURATION, ENERGY))

PROFILE_CLEAN_SEISMIC_EVENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count FROM ({CLEAN_SEISMIC_EVENTS_SQL})"
    for c, t in [("FECHA_CORTE", "date"), ("DATETIME_UTC", "timestamp_ntz"), ("UBIGEO", "string"), ("ANIO", "bigint"),
                 ("DEPARTAMENTO", "string"), ("PROVINCIA", "string"), ("TIPO", "string"),
                 ("FRECUENCIA_PRINCIPAL", "double"), ("DURACION", "double"), ("ENERGIA", "double"),
                 ("VOLCAN", "string")])

ENERGY_OLS_FIT_SQL = f"""
WITH m AS (
  SELECT count(*) AS n, avg(ENERGIA) AS my, avg(FRECUENCIA_PRINCIPAL) AS m1, avg(DURACION) AS m2,
    var_pop(FRECUENCIA_PRINCIPAL) * count(*) AS s11, var_pop(DURACION) * count(*) AS s22,
    covar_pop(FRECUENCIA_PRINCIPAL, DURACION) * count(*) AS s12,
    covar_pop(FRECUENCIA_PRINCIPAL, ENERGIA) * count(*) AS s1y, covar_pop(DURACION, ENERGIA) * count(*) AS s2y
  FROM ({CLEAN_SEISMIC_EVENTS_SQL})
  WHERE FRECUENCIA_PRINCIPAL IS NOT NULL AND DURACION IS NOT NULL AND ENERGIA IS NOT NULL),
b AS (
  SELECT *,
    CASE WHEN n <= 2 THEN NULL WHEN abs(s11 * s22 - s12 * s12) <= 1e-4 THEN 0.0
         ELSE (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END AS b1,
    CASE WHEN n <= 2 THEN NULL WHEN abs(s11 * s22 - s12 * s12) <= 1e-4 THEN 0.0
         ELSE (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END AS b2
  FROM m)
SELECT n::BIGINT AS n, my AS mean_energy, m1 AS mean_frequency, m2 AS mean_duration,
  CASE WHEN n > 2 THEN my - b1 * m1 - b2 * m2 END AS intercept, b1 AS coef_frequency, b2 AS coef_duration
FROM b
"""

PROFILE_SEISMIC_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count FROM seismic_events"
    for c, t in [("FECHA_UTC", "bigint"), ("HORA_UTC", "bigint"), ("FECHA_CORTE", "bigint"), ("UBIGEO", "string"),
                 ("ANIO", "bigint"), ("DEPARTAMENTO", "string"), ("PROVINCIA", "string"), ("TIPO", "string"),
                 ("FRECUENCIA_PRINCIPAL", "double"), ("DURACION", "double"), ("ENERGIA", "double"),
                 ("VOLCAN", "string")])
