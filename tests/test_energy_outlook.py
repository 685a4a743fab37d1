"""Quantiles of many groups, implausible readings and forecasts, against brute force and laws that they must keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quipu.operators.forecast import seasonal_forecast
from quipu.operators.group_quantiles import between, group_order_statistics
from quipu.plans.electricity import fact_rows, read_billing_export
from quipu.plans.energy_market import billing_consumption_outliers, consumption_outliers, forecast_energy_by_use
from quipu.sources.tables import POWER_BILLING
from tests.conftest import write_tables


def test_group_quantiles_match_numpy(spark):
    draw = np.random.default_rng(1)
    groups = {("a", 1): draw.integers(0, 900, 4000), ("a", None): draw.normal(size=31), (None, 1): [5.0], ("b", 2): [3, 3, 3, 9]}
    rows = [(*k, float(v)) for k, values in groups.items() for v in values] + [("a", 1, None), ("z", 1, None)]
    df = spark.createDataFrame(rows, "k string, g int, x double").repartition(5)
    got = {(r.k, r.g): r for r in group_order_statistics(df, ["k", "g"], "x", [0.25, 0.5, 1.0]).select(
        "k", "g", "n", *[between(i).alias(f"q{i}") for i in range(3)]).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key].n == len(values)
        assert [got[key][f"q{i}"] for i in range(3)] == pytest.approx(np.quantile(values, [0.25, 0.5, 1.0]).tolist())


def billing(month, consumption, company="AAA", use="Comercial", supplies=10, system="S1"):
    return (month, "20240201", "20240131", company, "X", "PRIVADAS", 1, "BT5B", use, system, supplies, consumption)


def test_readings_in_a_wrong_unit_are_outliers(spark, tmp_path):
    usual = [billing("202401", 90.0 + i) for i in range(20)]
    wrong = [billing("202402", 95_000.0), billing("202402", 95_000.0), billing("202403", 0.1)]
    alike = [billing("202401", 7.0, "BBB")] * 9 + [billing("202401", 0.0, "BBB"), billing("202401", None, "BBB")]
    folder = write_tables(spark, tmp_path, {POWER_BILLING: usual + wrong + alike})
    got = billing_consumption_outliers(spark, folder)
    assert sorted((r.MES_FACTURACION, r.direction, r.typical_consumption) for r in got.collect()) == [
        ("202402", "high", 100.0), ("202402", "high", 100.0), ("202403", "low", 100.0)]
    scaled = fact_rows(read_billing_export(spark, folder)).withColumn("PROMEDIO_CONSUMO", F.col("PROMEDIO_CONSUMO") * 1000)
    assert consumption_outliers(scaled).count() == 3


def months(first, n):
    return [f"{y}{m:02d}" for y in range(first, first + n) for m in range(1, 13)]


def test_forecasts_are_finite_and_not_negative():
    draw = np.random.default_rng(3)
    for n in (0, 1, 11, 12, 25, 60):
        for history in (draw.random(n), np.zeros(n), np.linspace(100, 0, n), np.append(np.zeros(n), 1.0)):
            ahead = seasonal_forecast(history)
            assert ahead.shape == (12,) and np.isfinite(ahead).all() and (ahead >= 0).all()
    growing = np.concatenate([np.arange(1, 13) * level for level in (10, 12, 14, 16)])
    assert np.abs(seasonal_forecast(growing) - np.arange(1, 13) * 18).max() < 1e-6
