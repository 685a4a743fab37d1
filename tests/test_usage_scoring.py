"""A model that is saved, loaded and applied to arriving files."""

import pytest
from pyspark.sql import functions as F

from quipu.plans.usage_scoring import SCORED_SCHEMA, save_usage_model, scorable_lines, with_predicted_use
from quipu.sources.tables import BILLING_SCHEMA
from quipu.streaming import jobs
from quipu.streaming.core import run_to_end


def billing(month, use, supplies, consumption):
    return (month, "20240201", "20240131", "A", "X", "PRIVADAS", 1, "BT5B", use, "S1", supplies, consumption)


def test_arriving_lines_are_scored_once_by_the_saved_model(spark, tmp_path):
    landing, table, checkpoint, saved = (str(tmp_path / n) for n in ("landing", "table", "checkpoint", "saved"))
    past = [billing("202201", *row) for i in range(60) for row in ((" Industrial", 1, 50.0 + i % 7), ("Residencial", 60 + i % 5, 2.0))]
    assert save_usage_model(spark.createDataFrame(past, BILLING_SCHEMA), saved, max_iter=30)
    assert {"accuracy", "weighted_recall", "weighted_f1", "log_loss"} <= {r[0] for r in spark.read.parquet(f"{saved}/metrics").collect()}
    arriving = [[billing("202301", "Industrial", 1, 52.0), billing("202301", "Unknown", 1, 52.0), billing("202301", "Industrial", 0, 9.0)],
                [billing("202302", "Unknown", 61, 2.0), billing("202302", "Unknown", 61, 2.0), billing("202302", "Industrial", 5, None)]]
    for wave, rows in enumerate(arriving):
        spark.createDataFrame(rows, BILLING_SCHEMA).write.parquet(f"{landing}/{wave}")
        run_to_end(jobs.score_arriving_billing(spark, landing, table, checkpoint, saved))
    run_to_end(jobs.score_arriving_billing(spark, landing, table, checkpoint, saved))  # a restart with nothing new
    got = spark.read.schema(SCORED_SCHEMA).parquet(table)
    assert sorted((r.USO, r.SUMINISTROS, r.predicted_use) for r in got.collect()) == [
        ("Industrial", 1, "Industrial"), ("Unknown", 1, "Industrial"), ("Unknown", 61, "Residencial"), ("Unknown", 61, "Residencial")]
    assert got.where(~F.col("probability").between(0.5, 1)).isEmpty()
    together = with_predicted_use(scorable_lines(spark.createDataFrame(sum(arriving, []), BILLING_SCHEMA)), saved)
    assert sorted(r.probability for r in together.collect()) == pytest.approx(sorted(r.probability for r in got.collect()))


def test_nothing_is_saved_without_usable_rows(spark, tmp_path):
    assert not save_usage_model(spark.createDataFrame([billing("202201", "Industrial", 0, 1.0)], BILLING_SCHEMA), str(tmp_path / "saved"))
