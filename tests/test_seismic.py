import math

import pytest

from quipu.plans import seismic
from tests.conftest import write_tables


def event(date, time, tipo="VT", freq=4.0, dur=10.0, energy=1.0, corte=20250131):
    return (date, time, corte, "040101", date // 10000 if date else None, "AREQUIPA", "AREQUIPA", tipo, freq, dur,
            energy, "NEVADO")


@pytest.fixture
def tables(spark, tmp_path):
    def make(rows):
        return write_tables(spark, tmp_path / "t", {"seismic_events": rows})
    return make


def test_cleaning_drops_only_invalid_times(spark, tables):
    folder = tables([event(20240101, 5), event(20240101, 250000), event(20240101, 1234567), event(20230231, 0),
                     event(202301, 10), event(None, 5), event(20240102, None), event(20240101, 5),
                     event(20240103, 120000, corte=20250230)])
    rows = seismic.clean_seismic_events(spark, folder).collect()
    assert len(rows) == 3  # the repeated row stays
    assert sorted(str(r["DATETIME_UTC"]) for r in rows) == ["2024-01-01 00:00:05"] * 2 + ["2024-01-03 12:00:00"]
    assert [r["FECHA_CORTE"] for r in rows if r["DATETIME_UTC"].day == 3] == [None]


def test_single_value_statistics(spark, tables):
    folder = tables([event(20240101, 10 + i, dur=d) for i, d in enumerate([1.0, 2.0, 3.0, 10.0])]
                    + [event(20240101, 30, dur=None)])
    assert seismic.median_event_duration(spark, folder).first()[0] == 2.5
    assert math.isclose(seismic.stddev_event_duration(spark, folder).first()[0], math.sqrt(12.5))
    assert seismic.mean_event_duration(spark, folder).first()[0] == 4.0


def test_no_duration_gives_no_row(spark, tables):
    folder = tables([event(20240101, 10, dur=None), event(20230231, 10, dur=5.0)])
    assert seismic.mean_event_duration(spark, folder).count() == 0
    assert seismic.median_event_duration(spark, folder).count() == 0
    assert seismic.stddev_event_duration(spark, folder).count() == 0


def test_growth_rank_needs_the_calendar_predecessor(spark, tables):
    months = [(20231115, 10.0), (20231215, 20.0), (20240115, 0.0), (20240215, 5.0), (20240415, 9.0)]
    folder = tables([event(d, 120000, energy=e) for d, e in months])
    rows = [(r["month"], r["growth_pct"], r["rank"])
            for r in seismic.monthly_energy_growth_rank(spark, folder).orderBy("rank").collect()]
    assert rows == [("2023-12", 100.0, 1), ("2024-02", 0.0, 2), ("2024-01", -100.0, 3)]


def test_frequency_bands_edges_and_null_energy(spark, tables):
    folder = tables([event(20240101, 1, freq=2.99, energy=2.0), event(20240101, 2, freq=3.0, energy=4.0),
                     event(20240101, 3, freq=6.0, energy=None), event(20240101, 4, freq=None, energy=1.0)])
    got = {(r["TIPO"], r["band"]): (r["mean_energy"], r["energy_count"])
           for r in seismic.energy_by_frequency_band(spark, folder).collect()}
    assert got == {("VT", "Baja"): (2.0, 1), ("VT", "Media"): (4.0, 1), ("VT", "Alta"): (0.0, 0)}


def test_peak_month_compares_rounded_means(spark, tables):
    folder = tables([event(20240315, 1, dur=10.001), event(20230515, 1, dur=10.004), event(20230615, 1, tipo="LH",
                                                                                          dur=0.0)])
    got = {r["TIPO"]: (r["peak_month"], r["peak_mean_duration"], r["event_count"])
           for r in seismic.peak_duration_month_by_type(spark, folder).collect()}
    assert got == {"VT": (3, 10.0, 2), "LH": (None, 0.0, 1)}


def test_day_classes(spark, tables):
    folder = tables([event(20240101 + i, 120000, energy=e) for i, e in enumerate([0.0, 1.0, 3.0, 4.0])])
    row = seismic.energy_day_classes(spark, folder).first()
    assert (row["day_count"], row["mean_daily_energy"], row["high_threshold"]) == (4, 2.0, 3.0)
    assert (row["high_days"], row["medium_days"], row["low_days"]) == (2, 1, 1)


def test_ols_exact_singular_and_small(spark, tables):
    corners = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0)]
    folder = tables([event(20240101, i, freq=a, dur=b, energy=1 + 2 * a + 3 * b) for i, (a, b) in enumerate(corners)])
    row = seismic.energy_ols_fit(spark, folder).first()
    assert [round(row[c], 9) for c in ("intercept", "coef_frequency", "coef_duration")] == [1.0, 2.0, 3.0]
    assert row["n"] == 4


def test_ols_singular_and_too_few(spark, tmp_path):
    collinear = [event(20240101, i, freq=float(i), dur=2.0 * i, energy=float(i * i)) for i in range(5)]
    row = seismic.energy_ols_fit(spark, write_tables(spark, tmp_path / "a", {"seismic_events": collinear})).first()
    assert (row["coef_frequency"], row["coef_duration"]) == (0.0, 0.0)
    assert row["intercept"] == row["mean_energy"]
    two = [event(20240101, i, freq=float(i), dur=1.0 + i * i, energy=1.0) for i in range(2)]
    row = seismic.energy_ols_fit(spark, write_tables(spark, tmp_path / "b", {"seismic_events": two})).first()
    assert (row["intercept"], row["coef_frequency"], row["coef_duration"]) == (None, None, None)


def test_gaussian_priors(spark, tables):
    folder = tables([event(20240101, i, tipo="VT", freq=float(i)) for i in range(3)]
                    + [event(20240101, 9, tipo="LH", freq=5.0)])
    got = {r["TIPO"]: (r["n"], r["prior"], r["std_frequency"])
           for r in seismic.event_type_gaussian_profile(spark, folder).collect()}
    assert got["LH"] == (1, 0.25, 0.0)
    assert got["VT"][:2] == (3, 0.75)


def test_outlier_summary_example(spark, tables):
    folder = tables([event(20240101, i, dur=d) for i, d in enumerate([1.0, 2.0, 3.0, 10.0])])
    row = [r for r in seismic.seismic_outlier_summary(spark, folder).collect() if r["column_name"] == "DURACION"][0]
    assert (row["q1"], row["q3"], row["lower_whisker"], row["upper_whisker"], row["outlier_count"]) == \
        (1.75, 4.75, 1.0, 3.0, 1)


def test_duplicate_count(spark, tables):
    folder = tables([event(20240101, 1)] * 3 + [event(20240101, 2), event(None, None)] * 2)
    row = seismic.count_duplicate_seismic_rows(spark, folder).first()
    assert (row["total_rows"], row["duplicate_rows"]) == (7, 4)


def test_ols_agrees_with_mllib(spark, odd_dir):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    events = seismic.clean_event_rows(seismic.read_seismic_export(spark, odd_dir)).dropna(
        subset=["FRECUENCIA_PRINCIPAL", "DURACION", "ENERGIA"])
    data = VectorAssembler(inputCols=["FRECUENCIA_PRINCIPAL", "DURACION"], outputCol="features").transform(events)
    lr = LinearRegression(featuresCol="features", labelCol="ENERGIA", regParam=0.0, solver="normal",
                          standardization=False).fit(data)
    row = seismic.energy_ols_fit(spark, odd_dir).first()
    assert math.isclose(row["intercept"], lr.intercept, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(row["coef_frequency"], lr.coefficients[0], rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(row["coef_duration"], lr.coefficients[1], rel_tol=1e-6, abs_tol=1e-12)


def test_written_report_lines(spark, tables, tmp_path):
    import glob
    folder = tables([event(20240101, 10 + i, dur=d, freq=2.0, energy=0.5) for i, d in enumerate([1.0, 2.0, 3.0, 10.0])])
    seismic.median_event_duration(spark, folder, output_dir=str(tmp_path / "median")).collect()
    seismic.energy_by_frequency_band(spark, folder, output_dir=str(tmp_path / "bands")).collect()

    def lines(name):
        return [line for f in glob.glob(str(tmp_path / name / "**" / "part-*"), recursive=True)
                for line in open(f, encoding="utf-8").read().splitlines()]
    assert lines("median") == ["duración central (s): 2.5"]
    assert lines("bands") == ["VT;banda Baja;energía media 0.500000;4 eventos"]
