import sys

import numpy as np
import pandas as pd

from quipu.operators.quantiles import _settle, _Target, exact_percentiles


def test_matches_numpy_with_a_hot_value_and_refinement(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.lognormal(0, 2, 60000), 5)
    a[:20000] = 3.5  # a third of the rows share one value
    b = rng.integers(0, 4, 60000).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b})).repartition(7)
    got = exact_percentiles(df, ["a", "b"], [0.1, 0.25, 0.5, 0.75, 0.99], collect_limit=500)
    for name, values in (("a", a), ("b", b)):
        assert np.allclose(got[name], np.percentile(values, [10, 25, 50, 75, 99]), rtol=0, atol=1e-12)


def test_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "x double, y double")
    got = exact_percentiles(df, ["x", "y"], [0.25, 0.5, 0.75])
    assert got["x"] == [1.75, 2.5, 4.75]
    assert got["y"] == [None, None, None]


def test_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame(pd.DataFrame({"v": rng.normal(size=5000)}))
    one = exact_percentiles(df.coalesce(1), ["v"], [0.5], collect_limit=100)
    many = exact_percentiles(df.repartition(9), ["v"], [0.5], collect_limit=100)
    assert one == many


def test_brackets_beside_zero_need_no_subnormal_numbers(spark):
    """Where those count as zero, a bracket that begins right above zero would take in all zeros again."""
    target = _Target("v", rank=7, hi=3.0, inside=15)
    _settle(target, 0.0, 2.0, below=0, inside=13, at_lo=6, at_hi=5)
    assert target.value is None and target.inside == 2
    assert all(end == 0 or abs(end) >= sys.float_info.min for end in (target.lo, target.hi))
    df = spark.createDataFrame([(float(v),) for v in [0] * 6 + [1] * 2 + [2] * 5 + [3] * 2], "v double")
    assert exact_percentiles(df, ["v"], [0.5], collect_limit=3, grid=20, accuracy=200) == {"v": [1.0]}
