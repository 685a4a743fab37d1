"""Operators against brute-force Python versions on generated inputs (ties, gaps and repeats included)."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quipu.operators.quantiles import exact_percentiles
from quipu.operators.timeseries import annual_day_classes, growth_ranking, with_previous_period
from quipu.functions import previous_month_text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=300),
       st.sampled_from([3, 10, 10_000]))
def test_exact_percentiles_match_numpy(spark, values, limit):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
    got = exact_percentiles(df, ["v"], [0.0, 0.25, 0.5, 0.9, 1.0], collect_limit=limit, grid=20, accuracy=200)["v"]
    assert np.allclose(got, np.percentile(values, [0, 25, 50, 90, 100]), atol=1e-9)


def _month(i: int) -> str:
    return f"{2020 + i // 12}-{i % 12 + 1:02d}"


@SETTINGS
@given(st.dictionaries(st.integers(min_value=0, max_value=30), st.integers(min_value=0, max_value=5), min_size=1))
def test_growth_ranking_matches_brute_force(spark, totals):
    rows = [(_month(i), float(t)) for i, t in totals.items()]
    df = spark.createDataFrame(rows, "month string, total double")
    pairs = with_previous_period(df, "month", "total", previous_month_text("month", "yyyy-MM"))
    got = [(r["month"], r["growth_pct"], r["rank"]) for r in growth_ranking(pairs, "month", "total").collect()]
    expected = []
    for i, t in totals.items():
        if i - 1 in totals:
            p = totals[i - 1]
            expected.append((_month(i), (t - p) / p * 100.0 if p > 0 else 0.0))
    expected.sort(key=lambda e: (-e[1], e[0]))
    assert sorted(got, key=lambda g: g[2]) == [(m, g, k + 1) for k, (m, g) in enumerate(expected)]


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=700), st.integers(min_value=0, max_value=9)),
                min_size=1, max_size=60, unique_by=lambda x: x[0]))
def test_day_classes_match_brute_force(spark, days):
    start = dt.date(2023, 1, 1)
    rows = [(start + dt.timedelta(days=d), float(e)) for d, e in days]
    got = {r["year"]: (r["day_count"], r["high_days"], r["medium_days"], r["low_days"])
           for r in annual_day_classes(spark.createDataFrame(rows, "day date, total_energy double")).collect()}
    expected = {}
    for year in {d.year for d, _ in rows}:
        totals = [e for d, e in rows if d.year == year]
        mean = sum(totals) / len(totals)
        high = sum(1 for e in totals if e >= 1.5 * mean)
        medium = sum(1 for e in totals if 1.5 * mean > e >= 0.5 * mean)
        expected[year] = (len(totals), high, medium, len(totals) - high - medium)
    assert got == expected


ROWS = st.lists(st.tuples(st.integers(min_value=0, max_value=6), st.sampled_from(["a", "b", " a", None]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=3))), max_size=80)


@SETTINGS
@given(ROWS)
def test_first_row_per_key_takes_whole_source_rows(spark, rows):
    from quipu.operators.relational import first_row_per_key
    df = spark.createDataFrame(rows, "k int, s string, n int")
    got = [tuple(r) for r in first_row_per_key(df, "k").collect()]
    assert sorted(r[0] for r in got) == sorted({r[0] for r in rows})
    assert all(r in rows for r in got)
