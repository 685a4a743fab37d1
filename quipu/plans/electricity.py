"""Billed electricity use, reshaped into a star schema.

The raw export has one row per (month, company, grid system, tariff) line.
``build_consumption_star`` cleans it into a consumption fact and two small
dimensions (companies and tariffs) and writes all three as JSON array files.
The other jobs read the star back or derive it again from the export.

Dimensions are distinct projections of the export; their size follows the
number of companies and tariffs, not the number of billing lines, and every
join checks that size before broadcasting (see
``quipu.sources.written.checked_broadcast``).  The grouped report first
reduces the fact to one row per (company, tariff) and only then joins, so the
join never sees the billing lines themselves.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quipu.functions import nbsp_to_space, previous_month_text, strip_unicode_space
from quipu.operators.ml import (classification_metrics, decode_labels, feature_importances, forest_pipeline,
                                label_index_table, materialise, metrics_frame, perceptron_pipeline)
from quipu.operators.profiling import count_duplicate_rows, profile_columns, row_counts
from quipu.operators.relational import extract_dimension, star_join, top_k
from quipu.operators.sampling import assign_split
from quipu.operators.timeseries import growth_ranking, totals_by_period, with_previous_period
from quipu.plans.common import save_table
from quipu.session import run_folder
from quipu.sources.csv import read_csv_any_encoding
from quipu.sources.json_records import read_json_records, write_json_records
from quipu.sources.tables import BILLING_SCHEMA, POWER_BILLING, read_table
from quipu.sources.written import written_once

RESIDENTIAL = "Residencial"
SEED = 12345
TRAIN_FRACTION = 0.8
FEATURES = ["PROMEDIO_CONSUMO", "SUMINISTROS"]

FACT_COLUMNS = ["MES_FACTURACION", "FECHA_EMISION", "FECHA_CORTE", "COD_EMPRESA", "COD_TARIFA", "COD_SIS_ELECTR",
                "SUMINISTROS", "PROMEDIO_CONSUMO"]

FACT_SCHEMA = T.StructType([BILLING_SCHEMA[c] for c in FACT_COLUMNS])
COMPANY_SCHEMA = T.StructType([BILLING_SCHEMA[c] for c in ("COD_EMPRESA", "RAZON_SOCIAL", "GRUPO")])
TARIFF_SCHEMA = T.StructType([BILLING_SCHEMA[c] for c in ("COD_TARIFA", "ATARIFA", "USO")])


def read_billing_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export from the Parquet table."""
    return read_table(spark, tables_dir, POWER_BILLING)


def read_billing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw export from CSV files, each decoded as UTF-8 or Latin-1 according to its bytes."""
    return read_csv_any_encoding(spark, path, BILLING_SCHEMA)


def fact_rows(raw: DataFrame, others: list[str] | None = None) -> DataFrame:
    """One fact row per export row: codes trimmed of Unicode white space, missing measures as 0.

    The columns ``others`` are carried along as they are.
    """
    return raw.select(
        "MES_FACTURACION", "FECHA_EMISION", "FECHA_CORTE",
        strip_unicode_space("COD_EMPRESA").alias("COD_EMPRESA"),
        "COD_TARIFA",
        strip_unicode_space("COD_SIS_ELECTR").alias("COD_SIS_ELECTR"),
        F.coalesce("SUMINISTROS", F.lit(0).cast("bigint")).alias("SUMINISTROS"),
        F.coalesce("PROMEDIO_CONSUMO", F.lit(0.0)).alias("PROMEDIO_CONSUMO"), *(others or []))


def _clean_labels(raw: DataFrame) -> DataFrame:
    """The export with the columns of both dimensions trimmed; no-break spaces in tariff names become spaces."""
    trimmed = {c: strip_unicode_space(c) for c in ("COD_EMPRESA", "RAZON_SOCIAL", "GRUPO", "USO")}
    return raw.withColumns({**trimmed, "ATARIFA": strip_unicode_space(nbsp_to_space("ATARIFA"))})


def company_rows(raw: DataFrame) -> DataFrame:
    """Distinct (code, legal name, group) after trimming; a code with two names keeps both rows."""
    return extract_dimension(_clean_labels(raw), COMPANY_SCHEMA.names)


def tariff_rows(raw: DataFrame) -> DataFrame:
    """Distinct (code, name, use): no-break spaces in the name become spaces, both texts are trimmed."""
    return extract_dimension(_clean_labels(raw), TARIFF_SCHEMA.names)


def star_parts(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact, companies and tariffs.  Both dimensions follow from one pass that keeps what occurs together."""
    labels = written_once(extract_dimension(_clean_labels(raw), [*COMPANY_SCHEMA.names, *TARIFF_SCHEMA.names]))
    return (fact_rows(raw), extract_dimension(labels, COMPANY_SCHEMA.names),
            extract_dimension(labels, TARIFF_SCHEMA.names))


def _star_parts(spark: SparkSession, tables_dir: str):
    return star_parts(read_billing_export(spark, tables_dir))


def joined_star(fact: DataFrame, companies: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Fact joined to every company row of its code and every tariff row of its code."""
    return star_join(fact, [(companies, "COD_EMPRESA"), (tariffs, "COD_TARIFA")])


def build_consumption_star(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the export into a fact and two dimensions and write each as JSON array files.

    Returns the fact.  The written folders are ``companies``, ``tariffs`` and
    ``fact`` under the run folder; accented text is written as characters and
    null fields are kept.
    """
    write_consumption_star(spark, tables_dir, output_dir)
    return fact_rows(read_billing_export(spark, tables_dir))


def write_consumption_star(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> str:
    """Write the star as JSON arrays and return the folder holding it."""
    fact, companies, tariffs = _star_parts(spark, tables_dir)
    folder = run_folder(spark, "build_consumption_star", output_dir)
    write_json_records(companies, f"{folder}/companies")
    write_json_records(tariffs, f"{folder}/tariffs")
    write_json_records(fact, f"{folder}/fact")
    return folder


def read_consumption_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three written datasets, read back from their JSON array files with declared schemas."""
    return {"companies": read_json_records(spark, f"{folder}/companies", COMPANY_SCHEMA),
            "tariffs": read_json_records(spark, f"{folder}/tariffs", TARIFF_SCHEMA),
            "fact": read_json_records(spark, f"{folder}/fact", FACT_SCHEMA)}


def company_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct companies of the export: code, legal name and group, trimmed."""
    return company_rows(read_billing_export(spark, tables_dir))


def tariff_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tariffs of the export: code, cleaned name and use."""
    return tariff_rows(read_billing_export(spark, tables_dir))


def consumption_star_row_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the star, read the three JSON datasets back and count each one's records."""
    folder = write_consumption_star(spark, tables_dir, output_dir)
    return row_counts(read_consumption_star(spark, folder))


def top_consumption_rows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` fact rows with the highest average consumption."""
    fact = fact_rows(read_billing_export(spark, tables_dir))
    return top_k(fact, k, [F.col("PROMEDIO_CONSUMO").desc()])


def consumption_by_group_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (company group, tariff use) over the joined star: total and mean consumption,
    largest supply count and number of joined rows, largest total first.

    One pass reduces the export to the companies and tariffs that occur together, with their sums.  Both dimensions
    and the fact's sums per pair of codes follow from it; joining these reproduces the row-level join exactly (a code
    with two dimension rows contributes its sums twice, as its rows would).
    """
    labels = [*COMPANY_SCHEMA.names, *TARIFF_SCHEMA.names]
    reduced = written_once(fact_rows(_clean_labels(read_billing_export(spark, tables_dir)), [
        c for c in labels if c not in FACT_COLUMNS]).groupBy(*labels).agg(
        F.sum("PROMEDIO_CONSUMO").alias("s"), F.count(F.lit(1)).alias("c"), F.max("SUMINISTROS").alias("m")))
    partial = reduced.groupBy("COD_EMPRESA", "COD_TARIFA").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.max("m").alias("m"))
    joined = joined_star(partial, extract_dimension(reduced, COMPANY_SCHEMA.names),
                         extract_dimension(reduced, TARIFF_SCHEMA.names))
    grouped = joined.groupBy("GRUPO", "USO").agg(
        F.sum("s").alias("total_consumption"), F.sum("c").alias("record_count"),
        F.max("m").alias("max_supplies"))
    return (grouped.select("GRUPO", "USO", "total_consumption",
                           (F.col("total_consumption") / F.col("record_count")).alias("mean_consumption"),
                           F.col("max_supplies").cast("bigint").alias("max_supplies"),
                           F.col("record_count").cast("bigint").alias("record_count"))
            .orderBy(F.col("total_consumption").desc()))


def top_residential_consumption(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` residential star rows with the highest positive consumption, with company, tariff and group."""
    fact, companies, tariffs = _star_parts(spark, tables_dir)
    star = joined_star(fact.where(F.col("PROMEDIO_CONSUMO") > 0), companies,
                       tariffs.where(F.col("USO") == RESIDENTIAL))
    best = top_k(star, k, [F.col("PROMEDIO_CONSUMO").desc()])
    return best.select(F.col("RAZON_SOCIAL").alias("company"), F.col("ATARIFA").alias("tariff"),
                       F.col("GRUPO").alias("sector"), F.col("PROMEDIO_CONSUMO").alias("consumption"))


def training_rows(spark: SparkSession, tables_dir: str, train_fraction: float | None = None,
                  seed: int = SEED) -> DataFrame:
    """Joined star rows usable by the models: positive consumption and supplies, known use and group.

    With ``train_fraction`` a ``split`` column (train / test) is drawn on the
    fact rows at the scan, before any shuffle, so a recomputed partition draws
    the same assignment.
    """
    fact, companies, tariffs = _star_parts(spark, tables_dir)
    usable = fact.where((F.col("PROMEDIO_CONSUMO") > 0) & (F.col("SUMINISTROS") > 0))
    extra = []
    if train_fraction is not None:
        usable = assign_split(usable, train_fraction, seed)
        extra = ["split"]
    star = joined_star(usable, companies.where(F.col("GRUPO").isNotNull()), tariffs.where(F.col("USO").isNotNull()))
    return star.select("USO", "GRUPO", "PROMEDIO_CONSUMO", "SUMINISTROS", *extra)


def consumption_training_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training rows for the electricity models, written as a Parquet table for the model jobs."""
    return save_table(training_rows(spark, tables_dir), "consumption_training_rows", output_dir)


def usage_class_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct uses among the training rows (the perceptron's output size)."""
    return training_rows(spark, tables_dir).agg(F.count_distinct("USO").cast("bigint").alias("class_count"))


def usage_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses numbered 0.. by descending frequency among the training rows, ties by code point."""
    table = label_index_table(training_rows(spark, tables_dir), ["USO"])
    return table.select("category", "frequency", "label_index")


def _split_training(spark: SparkSession, tables_dir: str):
    """The written training rows and their train and test parts."""
    rows = materialise(training_rows(spark, tables_dir, TRAIN_FRACTION, SEED))
    return rows, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _fit_after_indexing(pipeline: Pipeline, rows: DataFrame, train: DataFrame) -> PipelineModel:
    """Fit the label indexer (the first stage) on all rows, as before a split, and the rest on ``train``."""
    label_indexer = pipeline.getStages()[0].fit(rows)
    rest = Pipeline(stages=pipeline.getStages()[1:]).fit(label_indexer.transform(train))
    return PipelineModel(stages=[label_indexer, *rest.stages])


def fit_usage_perceptron(rows: DataFrame, hidden: tuple[int, ...] = (5, 4), max_iter: int = 100) -> tuple[PipelineModel, int]:
    """The usage perceptron trained on the ``train`` part of ``rows``, and the number of uses in all of them."""
    classes = rows.select(F.count_distinct("USO")).first()[0]
    pipeline = perceptron_pipeline("USO", FEATURES, list(hidden), max(classes, 2), max_iter=max_iter, seed=SEED)
    return _fit_after_indexing(pipeline, rows, rows.where(F.col("split") == "train")), classes


def _usage_perceptron(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (5, 4), max_iter: int = 100):
    rows, train, test = _split_training(spark, tables_dir)
    model, classes = fit_usage_perceptron(rows, hidden, max_iter)
    return model, rows, train, test, classes


def _with_sizes(metrics: dict, rows: DataFrame) -> dict:
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    metrics.update({"train_rows": float(sizes.get("train", 0)), "test_rows": float(sizes.get("test", 0))})
    return metrics


def classify_usage_perceptron(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (5, 4),
                              max_iter: int = 100) -> DataFrame:
    """Perceptron (layers 2, 5, 4, classes; block 128; seed 12345) predicting use from consumption
    and supplies, trained on 80% of the rows; held-out accuracy, weighted precision, recall, F1 and log loss."""
    model, rows, _, test, classes = _usage_perceptron(spark, tables_dir, hidden, max_iter)
    metrics = _with_sizes(classification_metrics(model.transform(test)), rows)
    metrics["classes"] = float(classes)
    return metrics_frame(spark, metrics)


def _prediction_listing(model, test: DataFrame, label: str) -> DataFrame:
    scored = decode_labels(model.transform(test), model.stages[0].labels)
    return scored.select(label, F.col("label").cast("int").alias("label_index"), "PROMEDIO_CONSUMO", "SUMINISTROS",
                         F.col("prediction").cast("int").alias("predicted_index"),
                         F.col("predicted").alias(f"predicted_{label.lower()}"))


def usage_perceptron_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out row scored by the usage perceptron: actual use, features and predicted use."""
    model, _, _, test, _ = _usage_perceptron(spark, tables_dir)
    return _prediction_listing(model, test, "USO")


def _company_group_forest(spark: SparkSession, tables_dir: str):
    rows, train, test = _split_training(spark, tables_dir)
    model = _fit_after_indexing(forest_pipeline("GRUPO", FEATURES, seed=SEED, handle_invalid="skip"), rows, train)
    return model, rows, train, test


def classify_company_group_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (10 trees, depth 5, seed 12345) predicting company group from consumption and
    supplies; held-out accuracy, weighted precision, recall, F1 and log loss."""
    model, rows, _, test = _company_group_forest(spark, tables_dir)
    metrics = _with_sizes(classification_metrics(model.transform(test)), rows)
    return metrics_frame(spark, metrics)


def company_group_forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out row scored by the company-group forest: actual group, features and predicted group."""
    model, _, _, test = _company_group_forest(spark, tables_dir)
    return _prediction_listing(model, test, "GRUPO")


def company_group_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much consumption and supplies each contribute to the company-group forest."""
    model, rows, _, _ = _company_group_forest(spark, tables_dir)
    return spark.createDataFrame(feature_importances(model.stages[-1], FEATURES), "feature string, importance double")


def consumption_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total consumption per billing month, growth over the previous calendar month, ranked by growth."""
    fact, _, _ = _star_parts(spark, tables_dir)
    totals = totals_by_period(fact, F.col("MES_FACTURACION"), "PROMEDIO_CONSUMO", "month", "total_consumption")
    pairs = with_previous_period(totals, "month", "total_consumption", previous_month_text("month", "yyyyMM"))
    ranked = growth_ranking(pairs, "month", "total_consumption")
    return ranked.select("month", "total_consumption", "previous_total", "growth_pct",
                         F.col("rank").cast("int").alias("rank")).orderBy("rank")


def profile_billing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, present and missing values of every column of the raw export."""
    return profile_columns(read_billing_export(spark, tables_dir))


def count_duplicate_billing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw export and how many repeat an earlier row exactly."""
    return count_duplicate_rows(read_billing_export(spark, tables_dir))


# Reference SQL (DuckDB) over a view ``power_billing`` of the raw export; used by the tests.
# Unicode white space at the edges of a text: RE2's \s and \pZ plus vertical tab and next-line.
_EDGE = r"'^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$'"

BILLING_FACT_SQL = f"""
SELECT MES_FACTURACION, FECHA_EMISION, FECHA_CORTE,
  regexp_replace(COD_EMPRESA, {_EDGE}, '', 'g') AS COD_EMPRESA, COD_TARIFA,
  regexp_replace(COD_SIS_ELECTR, {_EDGE}, '', 'g') AS COD_SIS_ELECTR,
  coalesce(SUMINISTROS, 0)::BIGINT AS SUMINISTROS, coalesce(PROMEDIO_CONSUMO, 0.0) AS PROMEDIO_CONSUMO
FROM power_billing
"""

COMPANY_DIMENSION_SQL = f"""
SELECT DISTINCT regexp_replace(COD_EMPRESA, {_EDGE}, '', 'g') AS COD_EMPRESA,
  regexp_replace(RAZON_SOCIAL, {_EDGE}, '', 'g') AS RAZON_SOCIAL, regexp_replace(GRUPO, {_EDGE}, '', 'g') AS GRUPO
FROM power_billing
"""

TARIFF_DIMENSION_SQL = f"""
SELECT DISTINCT COD_TARIFA, regexp_replace(replace(ATARIFA, chr(160), ' '), {_EDGE}, '', 'g') AS ATARIFA,
  regexp_replace(USO, {_EDGE}, '', 'g') AS USO
FROM power_billing
"""

STAR_SQL = f"""
SELECT f.*, c.RAZON_SOCIAL, c.GRUPO, t.ATARIFA, t.USO
FROM ({BILLING_FACT_SQL}) f JOIN ({COMPANY_DIMENSION_SQL}) c USING (COD_EMPRESA)
JOIN ({TARIFF_DIMENSION_SQL}) t USING (COD_TARIFA)
"""

CONSUMPTION_BY_GROUP_USE_SQL = f"""
SELECT GRUPO, USO, sum(PROMEDIO_CONSUMO) AS total_consumption, avg(PROMEDIO_CONSUMO) AS mean_consumption,
  max(SUMINISTROS)::BIGINT AS max_supplies, count(*)::BIGINT AS record_count
FROM ({STAR_SQL}) GROUP BY ALL ORDER BY total_consumption DESC
"""

CONSUMPTION_TRAINING_ROWS_SQL = f"""
SELECT USO, GRUPO, PROMEDIO_CONSUMO, SUMINISTROS FROM ({STAR_SQL})
WHERE PROMEDIO_CONSUMO > 0 AND SUMINISTROS > 0 AND USO IS NOT NULL AND GRUPO IS NOT NULL
"""

USAGE_CLASS_COUNT_SQL = f"SELECT count(DISTINCT USO)::BIGINT AS class_count FROM ({CONSUMPTION_TRAINING_ROWS_SQL})"

USAGE_LABEL_INDEX_SQL = f"""
SELECT USO AS category, count(*)::BIGINT AS frequency,
  (row_number() OVER (ORDER BY count(*) DESC, USO) - 1)::INTEGER AS label_index
FROM ({CONSUMPTION_TRAINING_ROWS_SQL}) GROUP BY USO
"""

CONSUMPTION_MONTHLY_GROWTH_SQL = f"""
WITH totals AS (SELECT MES_FACTURACION AS month, sum(PROMEDIO_CONSUMO) AS total_consumption
                FROM ({BILLING_FACT_SQL}) GROUP BY 1),
pairs AS (
  SELECT c.month, c.total_consumption, p.total_consumption AS previous_total
  FROM totals c JOIN totals p
    ON p.month = strftime(try_strptime(c.month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m'))
SELECT month, total_consumption, previous_total,
  CASE WHEN previous_total > 0 THEN (total_consumption - previous_total) / previous_total * 100 ELSE 0 END
    AS growth_pct,
  (row_number() OVER (ORDER BY CASE WHEN previous_total > 0
     THEN (total_consumption - previous_total) / previous_total * 100 ELSE 0 END DESC, month))::INTEGER AS rank
FROM pairs ORDER BY rank
"""

PROFILE_BILLING_COLUMNS_SQL = """
SELECT column_name, data_type, non_null_count::BIGINT AS non_null_count, null_count::BIGINT AS null_count
FROM (UNPIVOT (SELECT
  count(MES_FACTURACION) AS MES_FACTURACION, count(FECHA_EMISION) AS FECHA_EMISION, count(FECHA_CORTE) AS FECHA_CORTE,
  count(COD_EMPRESA) AS COD_EMPRESA, count(RAZON_SOCIAL) AS RAZON_SOCIAL, count(GRUPO) AS GRUPO,
  count(COD_TARIFA) AS COD_TARIFA, count(ATARIFA) AS ATARIFA, count(USO) AS USO,
  count(COD_SIS_ELECTR) AS COD_SIS_ELECTR, count(SUMINISTROS) AS SUMINISTROS,
  count(PROMEDIO_CONSUMO) AS PROMEDIO_CONSUMO, count(*) AS total FROM power_billing)
  ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE non_null_count)
JOIN (VALUES ('MES_FACTURACION', 'string'), ('FECHA_EMISION', 'string'), ('FECHA_CORTE', 'string'),
  ('COD_EMPRESA', 'string'), ('RAZON_SOCIAL', 'string'), ('GRUPO', 'string'), ('COD_TARIFA', 'bigint'),
  ('ATARIFA', 'string'), ('USO', 'string'), ('COD_SIS_ELECTR', 'string'), ('SUMINISTROS', 'bigint'),
  ('PROMEDIO_CONSUMO', 'double')) AS types(column_name, data_type) USING (column_name),
LATERAL (SELECT total - non_null_count AS null_count)
"""

COUNT_DUPLICATE_BILLING_ROWS_SQL = """
SELECT sum(n)::BIGINT AS total_rows, sum(n - 1)::BIGINT AS duplicate_rows
FROM (SELECT count(*) AS n FROM power_billing
      GROUP BY MES_FACTURACION, FECHA_EMISION, FECHA_CORTE, COD_EMPRESA, RAZON_SOCIAL, GRUPO, COD_TARIFA, ATARIFA,
               USO, COD_SIS_ELECTR, SUMINISTROS, PROMEDIO_CONSUMO)
"""

CONSUMPTION_STAR_ROW_COUNTS_SQL = f"""
SELECT 'companies' AS table_name, count(*)::BIGINT AS row_count FROM ({COMPANY_DIMENSION_SQL})
UNION ALL SELECT 'tariffs', count(*)::BIGINT FROM ({TARIFF_DIMENSION_SQL})
UNION ALL SELECT 'fact', count(*)::BIGINT FROM power_billing
"""
