"""The school staffing census.

The census has one wide row per school listing.  ``normalize_schools`` splits
it into institutions (one row per school code, every attribute from one source
row) and staff (every listing's teacher counts, repeated codes kept), writes
both tables and, given a JDBC target, loads them with ``cod_mod`` as primary
key.  The queries filter, count, join and rank these two tables; the model
jobs train MLlib forests and a linear regression on their join.

Institutions are built with an aggregation (the smallest row of each code), so
a code listed many times is reduced on the map side.  Joins of institutions
and staff shuffle both on ``cod_mod`` unless adaptive execution finds one side
small at run time; filters are applied before the join on each side.  Staff
rows are the streamed (left) side and institutions, one row per code, the
buffered side, so a code with very many staff rows never has to be buffered.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.cleaning import drop_incomplete, project_columns
from quipu.operators.ml import (classification_metrics, decode_labels, feature_importances, forest_pipeline,
                                label_index_table, linear_pipeline, materialise, metrics_frame, regression_metrics)
from quipu.operators.profiling import describe_numeric, row_counts
from quipu.operators.relational import first_row_per_key, run_sql
from quipu.operators.sampling import assign_split
from quipu.plans.common import save_table
from quipu.session import run_folder
from quipu.sources.csv import read_csv_any_encoding
from quipu.sources.jdbc import key_violations, read_jdbc, write_jdbc
from quipu.sources.tables import CENSUS_SCHEMA, SCHOOL_CENSUS, read_table
from quipu.sources.versions import replace_tables

RURAL = "2.Rural"
PUBLIC = "1.Pública"        # precomposed ú (U+00FA)
PRESCHOOL = "1.Inicial"
LIMA = "LIMA"
LARGE_SCHOOL_TEACHERS = 20
FEMALE_MAJORITY, MALE_MAJORITY, BALANCED = "Mayoría Femenina", "Mayoría Masculina", "Mixto Equilibrado"
BALANCE_BOUNDS = (0.3, 0.7)
SEED = 12345
TRAIN_FRACTION = 0.7

INSTITUTION_COLUMNS = {
    "cod_mod": "cod_mod", "nombre_colegio": "cen_edu", "nivel_educativo": "nivel", "tipo_gestion": "gestion",
    "departamento": "dpto", "provincia": "prov", "distrito": "dist", "area_geografica": "area",
}

STAFF_COLUMNS = {
    "cod_mod": "cod_mod", "docentes_hombres": "docentes_hombres", "docentes_mujeres": "docentes_mujeres",
    "condicion_nombrados": "docentes_nombrados", "condicion_contratados": "docentes_contratados",
    "total_docentes": "docentes_total", "edad_menos_25": "docentes_25_menos_anios",
    "edad_26_35": "docentes_26_35_anios", "edad_36_45": "docentes_36_45_anios",
    "edad_46_55": "docentes_46_55_anios", "edad_56_65": "docentes_56_65_anios",
    "edad_mas_66": "docentes_66_a_mas_anios",
}

TRAINING_COLUMNS = ["cod_mod", "nivel_educativo", "area_geografica", "docentes_hombres", "docentes_mujeres",
                    "condicion_nombrados", "condicion_contratados", "total_docentes"]


def read_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw census from the Parquet table."""
    return read_table(spark, tables_dir, SCHOOL_CENSUS)


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """The census from comma-separated files with a header, each file decoded as UTF-8 or
    Latin-1 according to its own bytes."""
    return read_csv_any_encoding(spark, path, CENSUS_SCHEMA)


def institution_rows(census: DataFrame, file_order: bool = False) -> DataFrame:
    """One row per school code; all seven attributes come from one census row of that code.

    By default the row kept is the smallest by its seven attributes, which any
    rerun reproduces.  With ``file_order`` (Parquet sources) it is the code's
    first row in file order - files by path, rows by position - as a
    spreadsheet-style "keep first" would pick.
    """
    renamed = project_columns(census, INSTITUTION_COLUMNS)
    if not file_order:
        return first_row_per_key(renamed.where(F.col("cod_mod").isNotNull()), "cod_mod")
    positioned = renamed.select("*", F.col("_metadata.file_path").alias("__file"),
                                F.col("_metadata.row_index").alias("__row"))
    return first_row_per_key(positioned.where(F.col("cod_mod").isNotNull()), "cod_mod",
                             order_by=["__file", "__row"]).drop("__file", "__row")


def staff_rows(census: DataFrame) -> DataFrame:
    """Every census row's teacher counts under their cleaned names; totals are not recomputed."""
    return project_columns(census, STAFF_COLUMNS)


def _tables(spark: SparkSession, tables_dir: str, file_order: bool = False) -> tuple[DataFrame, DataFrame]:
    census = read_census(spark, tables_dir)
    return institution_rows(census, file_order), staff_rows(census)


def normalize_schools(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                      file_order: bool = False) -> DataFrame:
    """Split the census into institutions and staff and write both.

    The tables are written as Parquet under the run folder, where they replace
    those of an earlier run (see ``quipu.sources.versions``) once ``cod_mod`` is
    found to be unique and non-null on the written institutions.  With
    ``jdbc_url`` both are then loaded into that database, replacing earlier
    tables of the same names, with ``cod_mod`` as the institutions' primary key.
    Returns the written institutions.  ``file_order`` keeps each repeated code's
    first row in file order instead of its smallest row.
    """
    institutions, staff = _tables(spark, tables_dir, file_order)
    written = replace_tables(run_folder(spark, "normalize_schools", output_dir),
                             {"institutions": institutions, "staff": staff}, check_school_key)
    if jdbc_url:
        load_into_database(written["institutions"], written["staff"], jdbc_url, jdbc_properties or {})
    return written["institutions"]


def check_school_key(written: dict[str, DataFrame]) -> None:
    """Raise an error unless ``cod_mod`` is unique and non-null in the institutions."""
    if key_violations(written["institutions"].select("cod_mod"), "cod_mod"):
        raise ValueError("cod_mod is not unique and non-null in institutions")


def load_into_database(institutions: DataFrame, staff: DataFrame, url: str, properties: dict) -> None:
    """Replace the ``institutions`` and ``staff`` tables of a database; ``cod_mod`` keys institutions."""
    write_jdbc(institutions, url, "institutions", properties, primary_key="cod_mod")
    write_jdbc(staff, url, "staff", properties)


def school_jdbc_roundtrip(spark: SparkSession, tables_dir: str, jdbc_url: str, jdbc_properties: dict,
                          partitions: int = 8) -> DataFrame:
    """Load both tables into a database, read them back in parallel slices of ``cod_mod`` and count rows."""
    institutions, staff = _tables(spark, tables_dir)
    load_into_database(institutions, staff, jdbc_url, jdbc_properties)
    return row_counts({
        "institutions": read_jdbc(spark, jdbc_url, "institutions", jdbc_properties, "cod_mod", partitions),
        "staff": read_jdbc(spark, jdbc_url, "staff", jdbc_properties, "cod_mod", partitions)})


def school_table_row_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write institutions and staff as Parquet tables, read them back and count each one's rows."""
    institutions, staff = _tables(spark, tables_dir)
    return row_counts(replace_tables(run_folder(spark, "school_table_row_counts", output_dir),
                                     {"institutions": institutions, "staff": staff}))


def school_staff_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The staff side of the split, written as Parquet under the run folder, where it replaces an earlier one."""
    staff = staff_rows(read_census(spark, tables_dir))
    return replace_tables(run_folder(spark, "school_staff_table", output_dir), {"staff": staff})["staff"]


def rural_public_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rural schools (area exactly ``2.Rural``) whose management contains ``1.Pública``."""
    institutions, _ = _tables(spark, tables_dir)
    chosen = institutions.where((F.col("area_geografica") == RURAL) & F.col("tipo_gestion").contains(PUBLIC))
    return chosen.select("cod_mod", "nombre_colegio", "departamento", "area_geografica", "tipo_gestion")


def schools_sorted_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every school's name, department and district, by department then district (nulls first)."""
    institutions, _ = _tables(spark, tables_dir)
    return (institutions.select("nombre_colegio", "departamento", "distrito")
            .orderBy(F.col("departamento").asc_nulls_first(), F.col("distrito").asc_nulls_first()))


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def schools_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools per education level, most common first."""
    institutions, _ = _tables(spark, tables_dir)
    return _count_by(institutions, ["nivel_educativo"], "school_count").orderBy(F.col("school_count").desc())


def schools_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools per department, largest first (all departments)."""
    institutions, _ = _tables(spark, tables_dir)
    return _count_by(institutions, ["departamento"], "school_count").orderBy(F.col("school_count").desc())


def schools_by_management_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools per (management, area) in long form, ordered by management (nulls first)."""
    institutions, _ = _tables(spark, tables_dir)
    counts = _count_by(institutions, ["tipo_gestion", "area_geografica"], "school_count")
    return counts.orderBy(F.col("tipo_gestion").asc_nulls_first(), F.col("area_geografica").asc_nulls_first())


def staff_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tenured, contracted and total teachers per staff row (each over its non-null values)."""
    staff = staff_rows(read_census(spark, tables_dir))
    return staff.agg(F.avg("condicion_nombrados").alias("avg_tenured"),
                     F.avg("condicion_contratados").alias("avg_contracted"),
                     F.avg("total_docentes").alias("avg_total"))


def large_rural_schools(spark: SparkSession, tables_dir: str, above: int = LARGE_SCHOOL_TEACHERS) -> DataFrame:
    """Rural institutions paired with staff rows of more than ``above`` teachers, with counts by sex."""
    institutions, staff = _tables(spark, tables_dir)
    rural = institutions.where(F.col("area_geografica") == RURAL).select("cod_mod", "nombre_colegio", "departamento")
    large = staff.where(F.col("total_docentes") > above).select(
        "cod_mod", "total_docentes", "docentes_hombres", "docentes_mujeres")
    return large.join(rural, "cod_mod").select("nombre_colegio", "departamento", "total_docentes",
                                               "docentes_hombres", "docentes_mujeres")


def gender_balance_rows(staff: DataFrame, low: float = BALANCE_BOUNDS[0], high: float = BALANCE_BOUNDS[1]) -> DataFrame:
    """Staff rows with teachers, the share of women and its category: above ``high`` female majority,
    below ``low`` male majority, otherwise (bounds and unknown shares included) balanced."""
    staffed = staff.where(F.col("total_docentes") > 0)
    ratio = F.col("docentes_mujeres") / F.col("total_docentes")
    category = F.when(ratio > high, FEMALE_MAJORITY).when(ratio < low, MALE_MAJORITY).otherwise(BALANCED)
    return staffed.select("cod_mod", "docentes_mujeres", "total_docentes", ratio.alias("ratio_mujeres"),
                          category.alias("categoria_genero"))


def gender_balance_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staffed row as female majority (> 0.7 women), male majority (< 0.3) or balanced."""
    return gender_balance_rows(staff_rows(read_census(spark, tables_dir)))


def gender_balance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffed rows per gender-balance category."""
    rows = gender_balance_rows(staff_rows(read_census(spark, tables_dir)))
    return _count_by(rows, ["categoria_genero"], "row_count")


def contract_majority_schools(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Any ``limit`` institution/staff pairs with more contracted than tenured teachers."""
    institutions, staff = _tables(spark, tables_dir)
    return run_sql(spark, """
        SELECT i.nombre_colegio, i.departamento, i.tipo_gestion, s.condicion_nombrados, s.condicion_contratados
        FROM {staff} s JOIN {institutions} i ON i.cod_mod = s.cod_mod
        WHERE s.condicion_contratados > s.condicion_nombrados
        LIMIT {limit}""", institutions=institutions, staff=staff, limit=int(limit))


def largest_schools_in_department(spark: SparkSession, tables_dir: str, department: str = LIMA,
                                  k: int = 10) -> DataFrame:
    """The ``k`` pairs with the most teachers in ``department`` (null totals last)."""
    institutions, staff = _tables(spark, tables_dir)
    return run_sql(spark, """
        SELECT i.nombre_colegio, i.distrito, s.total_docentes
        FROM {staff} s JOIN {institutions} i ON i.cod_mod = s.cod_mod
        WHERE i.departamento = {department}
        ORDER BY s.total_docentes DESC NULLS LAST
        LIMIT {k}""", institutions=institutions, staff=staff, department=department, k=int(k))


def smallest_preschools(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` pre-schools with one or two teachers, by province (nulls first) then teachers."""
    institutions, staff = _tables(spark, tables_dir)
    return run_sql(spark, """
        SELECT i.provincia, i.distrito, i.nombre_colegio, s.total_docentes
        FROM {staff} s JOIN {institutions} i ON i.cod_mod = s.cod_mod
        WHERE i.nivel_educativo = {level} AND s.total_docentes > 0 AND s.total_docentes <= 2
        ORDER BY i.provincia ASC NULLS FIRST, s.total_docentes ASC
        LIMIT {k}""", institutions=institutions, staff=staff, level=PRESCHOOL, k=int(k))


STAFF_COUNT_COLUMNS = [c for c in STAFF_COLUMNS if c != "cod_mod"]


def describe_school_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of every teacher-count column."""
    return describe_numeric(staff_rows(read_census(spark, tables_dir)), STAFF_COUNT_COLUMNS)


def training_table(spark: SparkSession, tables_dir: str, train_fraction: float | None = None,
                   seed: int = SEED) -> DataFrame:
    """Institution/staff pairs with level, area and the five counts, rows with any null dropped.

    With ``train_fraction`` a ``split`` column (train / test) is added.  It is
    drawn on the staff rows right at the scan - each staff row gives exactly one
    training row, since institutions are unique per code - so a recomputed
    partition draws the same assignment.
    """
    institutions, staff = _tables(spark, tables_dir)
    staff_side = staff.select("cod_mod", "docentes_hombres", "docentes_mujeres", "condicion_nombrados",
                              "condicion_contratados", "total_docentes")
    extra = []
    if train_fraction is not None:
        staff_side = assign_split(staff_side, train_fraction, seed)
        extra = ["split"]
    pairs = staff_side.join(institutions.select("cod_mod", "nivel_educativo", "area_geografica"), "cod_mod")
    return drop_incomplete(pairs.select(TRAINING_COLUMNS + extra), subset=TRAINING_COLUMNS)


def school_training_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model rows, written as a Parquet table for the model jobs that follow."""
    return save_table(training_table(spark, tables_dir), "school_training_table", output_dir)


def school_label_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and area categories numbered 0.. by descending frequency, ties by code point."""
    return label_index_table(training_table(spark, tables_dir), ["nivel_educativo", "area_geografica"]).select(
        "column_name", "category", "frequency", "label_index")


def school_train_test_split(spark: SparkSession, tables_dir: str, train_fraction: float = TRAIN_FRACTION,
                            seed: int = SEED) -> DataFrame:
    """Every training row once, with ``split`` = train (probability 0.7) or test."""
    return training_table(spark, tables_dir, train_fraction, seed)


LEVEL_FEATURES = ["area_index", "docentes_hombres", "docentes_mujeres", "condicion_nombrados",
                  "condicion_contratados"]


def _level_forest(spark, tables_dir):
    """Forest of 10 trees, depth 5, predicting the level; indexers are fitted on all rows before the split."""
    rows = materialise(school_train_test_split(spark, tables_dir))
    pipeline = forest_pipeline("nivel_educativo", LEVEL_FEATURES, {"area_geografica": "area_index"}, seed=SEED)
    indexers = pipeline.getStages()[:2]
    fitted_indexers = Pipeline(stages=indexers).fit(rows)
    indexed = fitted_indexers.transform(rows)
    model = Pipeline(stages=pipeline.getStages()[2:]).fit(indexed.where(F.col("split") == "train"))
    return fitted_indexers, model, indexed.where(F.col("split") == "test"), rows


def classify_school_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy, weighted precision, recall and F1 of the school-level forest."""
    _, model, test, rows = _level_forest(spark, tables_dir)
    metrics = classification_metrics(model.transform(test))
    return metrics_frame(spark, metrics)


def school_level_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each input of the school-level forest."""
    _, model, _, rows = _level_forest(spark, tables_dir)
    return spark.createDataFrame(feature_importances(model.stages[-1], LEVEL_FEATURES),
                                 "feature string, importance double")


def school_level_prediction_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with actual and predicted level (names and indexes) and their teacher counts, plus
    hits, misses, total and hit percentage over all of them (the same totals on every row)."""
    indexers, model, test, _ = _level_forest(spark, tables_dir)
    scored = decode_labels(model.transform(test), indexers.stages[0].labels)
    listed = scored.select("cod_mod", F.col("nivel_educativo").alias("actual_level"),
                           F.col("predicted").alias("predicted_level"),
                           F.col("label").cast("int").alias("actual_index"),
                           F.col("prediction").cast("int").alias("predicted_index"),
                           "docentes_hombres", "docentes_mujeres", "total_docentes")
    hit = F.col("actual_level") == F.col("predicted_level")
    tally = listed.agg(F.count_if(hit).alias("hits"), F.count_if(~hit).alias("misses"),
                       F.count(F.lit(1)).alias("total")).first()
    hit_pct = tally["hits"] * 100.0 / tally["total"] if tally["total"] else None
    return listed.select("*",
                         F.lit(tally["hits"]).cast("bigint").alias("hits"),
                         F.lit(tally["misses"]).cast("bigint").alias("misses"),
                         F.lit(tally["total"]).cast("bigint").alias("total"),
                         F.lit(hit_pct).cast("double").alias("hit_pct"))


REGRESSION_FEATURES = ["area_index", "level_index", "total_docentes"]


def _tenured_regression(spark, tables_dir):
    rows = materialise(school_train_test_split(spark, tables_dir))
    pipeline = linear_pipeline("condicion_nombrados", REGRESSION_FEATURES,
                               {"area_geografica": "area_index", "nivel_educativo": "level_index"})
    indexers = Pipeline(stages=pipeline.getStages()[:2]).fit(rows)
    indexed = indexers.transform(rows)
    model = Pipeline(stages=pipeline.getStages()[2:]).fit(indexed.where(F.col("split") == "train"))
    return model, indexed.where(F.col("split") == "train"), indexed.where(F.col("split") == "test")


def regress_tenured_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised linear fit of tenured teachers on area index, level index and total teachers:
    coefficients, intercept, iterations and training RMSE."""
    model, _, _ = _tenured_regression(spark, tables_dir)
    lr = model.stages[-1]
    rows = [(f"coef_{name}", float(v)) for name, v in zip(REGRESSION_FEATURES, lr.coefficients.toArray())]
    rows += [("intercept", float(lr.intercept)), ("iterations", float(lr.summary.totalIterations)),
             ("train_rmse", float(lr.summary.rootMeanSquaredError))]
    return spark.createDataFrame(rows, "metric string, value double")


def tenured_staff_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the tenured-teacher regression (actual, predicted, error), with RMSE,
    MAE and R^2 over them repeated on every row."""
    model, _, test = _tenured_regression(spark, tables_dir)
    scored = model.transform(test).select(
        "cod_mod", F.col("condicion_nombrados").cast("double").alias("actual"), "prediction", "total_docentes",
        "area_geografica")
    metrics = regression_metrics(scored, "actual")
    return scored.select("cod_mod", "actual", F.col("prediction").alias("predicted"),
                         (F.col("actual") - F.col("prediction")).alias("error"), "total_docentes", "area_geografica",
                         *[F.lit(metrics.get(m)).cast("double").alias(m) for m in ("rmse", "mae", "r2")])


def school_encoding_roundtrip(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Census rows read back from CSV files written in UTF-8 or Latin-1, each decoded by its own bytes."""
    return read_census_csv(spark, csv_dir)


# Reference SQL (DuckDB) over a view ``school_census`` of the raw census; used by the tests.
STAFF_SQL = """
SELECT cod_mod, docentes_hombres, docentes_mujeres, docentes_nombrados AS condicion_nombrados,
  docentes_contratados AS condicion_contratados, docentes_total AS total_docentes,
  docentes_25_menos_anios AS edad_menos_25, docentes_26_35_anios AS edad_26_35, docentes_36_45_anios AS edad_36_45,
  docentes_46_55_anios AS edad_46_55, docentes_56_65_anios AS edad_56_65, docentes_66_a_mas_anios AS edad_mas_66
FROM school_census
"""

# Codes listed on one row only: their institution row is fixed.
SINGLE_ROW_INSTITUTIONS_SQL = """
SELECT cod_mod, cen_edu AS nombre_colegio, nivel AS nivel_educativo, gestion AS tipo_gestion, dpto AS departamento,
  prov AS provincia, dist AS distrito, area AS area_geografica
FROM school_census QUALIFY count(*) OVER (PARTITION BY cod_mod) = 1
"""

INSTITUTION_CODES_SQL = "SELECT DISTINCT cod_mod FROM school_census"

STAFF_AVERAGES_SQL = f"""
SELECT avg(condicion_nombrados) AS avg_tenured, avg(condicion_contratados) AS avg_contracted,
  avg(total_docentes) AS avg_total FROM ({STAFF_SQL})
"""

GENDER_BALANCE_BY_SCHOOL_SQL = f"""
SELECT cod_mod, docentes_mujeres, total_docentes, docentes_mujeres / total_docentes AS ratio_mujeres,
  CASE WHEN docentes_mujeres / total_docentes > 0.7 THEN 'Mayoría Femenina'
       WHEN docentes_mujeres / total_docentes < 0.3 THEN 'Mayoría Masculina' ELSE 'Mixto Equilibrado' END
    AS categoria_genero
FROM ({STAFF_SQL}) WHERE total_docentes > 0
"""

GENDER_BALANCE_COUNTS_SQL = f"""
SELECT categoria_genero, count(*)::BIGINT AS row_count FROM ({GENDER_BALANCE_BY_SCHOOL_SQL}) GROUP BY 1
"""

DESCRIBE_SCHOOL_STAFF_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS value_count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c})::DOUBLE AS min,
  quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
  quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM ({STAFF_SQL})"""
    for c in STAFF_COUNT_COLUMNS)

# The institution row of a code is its smallest census row by the seven attributes in order, nulls first.
INSTITUTIONS_SQL = """
SELECT cod_mod, cen_edu AS nombre_colegio, nivel AS nivel_educativo, gestion AS tipo_gestion, dpto AS departamento,
  prov AS provincia, dist AS distrito, area AS area_geografica
FROM school_census WHERE cod_mod IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_mod ORDER BY cen_edu NULLS FIRST, nivel NULLS FIRST,
  gestion NULLS FIRST, dpto NULLS FIRST, prov NULLS FIRST, dist NULLS FIRST, area NULLS FIRST) = 1
"""

RURAL_PUBLIC_SCHOOLS_SQL = f"""
SELECT cod_mod, nombre_colegio, departamento, area_geografica, tipo_gestion FROM ({INSTITUTIONS_SQL})
WHERE area_geografica = '2.Rural' AND contains(tipo_gestion, '1.Pública')
"""

SCHOOLS_BY_LEVEL_SQL = f"""
SELECT nivel_educativo, count(*)::BIGINT AS school_count FROM ({INSTITUTIONS_SQL}) GROUP BY 1
ORDER BY school_count DESC
"""

SCHOOLS_BY_DEPARTMENT_SQL = f"""
SELECT departamento, count(*)::BIGINT AS school_count FROM ({INSTITUTIONS_SQL}) GROUP BY 1
ORDER BY school_count DESC
"""

SCHOOLS_BY_MANAGEMENT_AREA_SQL = f"""
SELECT tipo_gestion, area_geografica, count(*)::BIGINT AS school_count FROM ({INSTITUTIONS_SQL}) GROUP BY 1, 2
ORDER BY tipo_gestion NULLS FIRST
"""

LARGE_RURAL_SCHOOLS_SQL = f"""
SELECT i.nombre_colegio, i.departamento, s.total_docentes, s.docentes_hombres, s.docentes_mujeres
FROM ({INSTITUTIONS_SQL}) i JOIN ({STAFF_SQL}) s USING (cod_mod)
WHERE i.area_geografica = '2.Rural' AND s.total_docentes > 20
"""

SCHOOL_TRAINING_TABLE_SQL = f"""
SELECT cod_mod, i.nivel_educativo, i.area_geografica, s.docentes_hombres, s.docentes_mujeres,
  s.condicion_nombrados, s.condicion_contratados, s.total_docentes
FROM ({INSTITUTIONS_SQL}) i JOIN ({STAFF_SQL}) s USING (cod_mod)
WHERE i.nivel_educativo IS NOT NULL AND i.area_geografica IS NOT NULL AND s.docentes_hombres IS NOT NULL
  AND s.docentes_mujeres IS NOT NULL AND s.condicion_nombrados IS NOT NULL AND s.condicion_contratados IS NOT NULL
  AND s.total_docentes IS NOT NULL
"""

SCHOOL_LABEL_INDEXES_SQL = f"""
SELECT column_name, category, count(*)::BIGINT AS frequency,
  (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS label_index
FROM (SELECT 'nivel_educativo' AS column_name, nivel_educativo AS category FROM ({SCHOOL_TRAINING_TABLE_SQL})
      UNION ALL
      SELECT 'area_geografica', area_geografica FROM ({SCHOOL_TRAINING_TABLE_SQL}))
GROUP BY 1, 2
"""

SCHOOLS_SORTED_BY_LOCATION_SQL = f"""
SELECT nombre_colegio, departamento, distrito FROM ({INSTITUTIONS_SQL})
ORDER BY departamento NULLS FIRST, distrito NULLS FIRST
"""

SCHOOL_TABLE_ROW_COUNTS_SQL = """
SELECT 'institutions' AS table_name, count(DISTINCT cod_mod)::BIGINT AS row_count FROM school_census
UNION ALL SELECT 'staff', count(*)::BIGINT FROM school_census
"""
