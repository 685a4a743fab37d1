import math

import numpy as np
from pyspark.sql import functions as F
from quipu.plans import electricity, schools


def test_tenured_regression_matches_normal_equations(spark, odd_dir):
    fit = {r["metric"]: r["value"] for r in schools.regress_tenured_staff(spark, odd_dir).collect()}
    model, train, _ = schools._tenured_regression(spark, odd_dir)
    rows = train.select("area_index", "level_index", "total_docentes", "condicion_nombrados").collect()
    x = np.array([[1.0, r[0], r[1], r[2]] for r in rows])
    y = np.array([float(r[3]) for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = [fit["intercept"], fit["coef_area_index"], fit["coef_level_index"], fit["coef_total_docentes"]]
    assert np.allclose(got, coef, rtol=1e-6, atol=1e-6)
    residual = y - x @ coef
    assert math.isclose(fit["train_rmse"], math.sqrt(np.mean(residual ** 2)), rel_tol=1e-6)


def test_tenured_predictions_report_their_own_errors(spark, odd_dir):
    rows = schools.tenured_staff_predictions(spark, odd_dir).collect()
    errors = np.array([r["actual"] - r["predicted"] for r in rows])
    assert all(math.isclose(r["error"], r["actual"] - r["predicted"], abs_tol=1e-9) for r in rows)
    assert math.isclose(rows[0]["rmse"], math.sqrt(np.mean(errors ** 2)), rel_tol=1e-9)
    assert math.isclose(rows[0]["mae"], float(np.mean(np.abs(errors))), rel_tol=1e-9)


def test_prediction_tally_adds_up(spark, odd_dir):
    rows = schools.school_level_prediction_tally(spark, odd_dir).collect()
    first = rows[0]
    assert first["hits"] + first["misses"] == first["total"] == len(rows)
    assert first["hits"] == sum(r["actual_level"] == r["predicted_level"] for r in rows)
    assert math.isclose(first["hit_pct"], 100.0 * first["hits"] / first["total"])


def test_electricity_prediction_listing_covers_the_test_rows(spark, odd_dir):
    listing = electricity.company_group_forest_predictions(spark, odd_dir)
    metrics = {r["metric"]: r["value"] for r in electricity.classify_company_group_forest(spark, odd_dir).collect()}
    assert listing.count() == metrics["test_rows"]
    groups = {r[0] for r in electricity.training_rows(spark, odd_dir).select("GRUPO").distinct().collect()}
    assert {r[0] for r in listing.select("predicted_grupo").distinct().collect()} <= groups
    hits = listing.where(F.col("GRUPO") == F.col("predicted_grupo")).count()
    assert math.isclose(hits / listing.count(), metrics["accuracy"])
