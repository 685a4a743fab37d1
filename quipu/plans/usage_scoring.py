"""A saved classifier of tariff use, and billing lines scored with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.operators.ml import classification_metrics, decode_labels, materialise, metrics_frame
from quipu.operators.sampling import assign_split
from quipu.plans.electricity import FEATURES, SEED, TRAIN_FRACTION, fit_usage_perceptron
from quipu.plans.energy_market import line_versions

SCORED_SCHEMA = ("MES_FACTURACION string, COD_EMPRESA string, COD_TARIFA long, COD_SIS_ELECTR string, SUMINISTROS long, "
                 "PROMEDIO_CONSUMO double, USO string, predicted_use string, probability double")


def scorable_lines(raw: DataFrame) -> DataFrame:
    """Cleaned billing lines that have supplies and a consumption."""
    return line_versions(raw).where((F.col("SUMINISTROS") > 0) & (F.col("PROMEDIO_CONSUMO") > 0))


def save_usage_model(past: DataFrame, folder: str, max_iter: int = 100) -> bool:
    """Train the usage perceptron on raw billing rows and keep it as ``folder/model``, its held-out quality as
    ``folder/metrics``.  Without usable rows nothing is saved and the result is false."""
    rows = materialise(assign_split(scorable_lines(past).select("USO", *FEATURES), TRAIN_FRACTION, SEED))
    if rows.where("split = 'train'").isEmpty():
        return False
    model, _ = fit_usage_perceptron(rows, max_iter=max_iter)
    model.write().save(f"{folder}/model")
    metrics = classification_metrics(model.transform(rows.where("split = 'test'")))
    metrics_frame(past.sparkSession, metrics).coalesce(1).write.parquet(f"{folder}/metrics")
    return True


def with_predicted_use(lines: DataFrame, folder: str) -> DataFrame:
    """Cleaned lines, also of a stream, with the use that the model saved in ``folder`` predicts and its probability.

    The actual use is only copied; it may be one that the model has never seen.
    """
    model = PipelineModel.load(f"{folder}/model")
    scored = PipelineModel(stages=model.stages[1:]).transform(lines)
    return decode_labels(scored, model.stages[0].labels, output="predicted_use").select(
        "MES_FACTURACION", "COD_EMPRESA", "COD_TARIFA", "COD_SIS_ELECTR", "SUMINISTROS", "PROMEDIO_CONSUMO", "USO",
        "predicted_use", F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1).alias("probability"))
