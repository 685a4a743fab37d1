"""The chance that a road accident is fatal, from where, when and how it happened."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.ml import LOG_LOSS_EPSILON, materialise
from quipu.plans.accidents import clean_accident_rows, read_accident_reports
from quipu.session import run_folder
from quipu.sources.versions import replace_tables
from quipu.sources.written import written_once

DATE, DEATHS = "fecha_accidente", "nro_fallecidos"
COPIED = [DATE, "departamento", "modalidad", "codigo_via", "km", "hora", DEATHS]
KNOWN_BEFORE = ["departamento", "modalidad", "codigo_via", "hora", "_month", "_weekday"]
RISK_SCHEMA = ("fecha_accidente date, departamento string, modalidad string, codigo_via string, km string, hora int, "
               "nro_fallecidos int, fatal_probability double")


def _log_loss(probability: F.Column) -> F.Column:
    likely = F.when(F.col(DEATHS) > 0, probability).otherwise(1 - probability)
    return F.avg(-F.log(F.greatest(likely, F.lit(LOG_LOSS_EPSILON))))


def accident_fatality_risk(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Accidents of the latest year with the chance that each is fatal, as a logistic model of all earlier years gives it.

    Values are hashed to places of a long sparse vector, so one that earlier years lack, or a null, just adds nothing.
    Writes the table ``log_loss`` below the run folder: that of the estimates, and of always giving the earlier years' share of
    fatal accidents.  Without earlier years the result is empty.
    """
    reports = clean_accident_rows(read_accident_reports(spark, tables_dir)).where(F.col(DATE).isNotNull())
    accidents = reports.select(*COPIED, F.month(DATE).alias("_month"), F.dayofweek(DATE).alias("_weekday"))
    latest = accidents.agg(F.max(F.year(DATE))).first()[0]
    earlier = materialise(accidents.where(F.year(DATE) < F.lit(latest)).withColumn(
        "label", F.coalesce(F.col(DEATHS) > 0, F.lit(False)).cast("double")))
    share = earlier.agg(F.avg("label")).first()[0]
    if share is None:
        return spark.createDataFrame([], RISK_SCHEMA)
    model = Pipeline(stages=[
        FeatureHasher(inputCols=KNOWN_BEFORE, categoricalCols=KNOWN_BEFORE, outputCol="features", numFeatures=1 << 14),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(earlier)
    scored = written_once(model.transform(accidents.where(F.year(DATE) == F.lit(latest))).select(
        *COPIED, vector_to_array("probability")[1].alias("fatal_probability")))
    replace_tables(run_folder(spark, "accident_fatality_risk", output_dir), {"log_loss": scored.agg(
        _log_loss(F.col("fatal_probability")).alias("estimates"), _log_loss(F.lit(share)).alias("constant_share"))})
    return scored
