"""Small hand-made inputs with known answers for the checks, current lines and rankings."""

import datetime as dt

from quipu.plans import road_hotspots, school_checks, schools, unrest
from quipu.sources.tables import ACCIDENTS_SCHEMA, BILLING_SCHEMA, POWER_BILLING, ROAD_ACCIDENTS, SCHOOL_CENSUS, SEISMIC_EVENTS
from quipu.plans.energy_market import company_market_share
from quipu.streaming import jobs
from quipu.streaming.core import run_to_end
from tests.conftest import write_tables


def census_row(code, men=1, women=1, tenured=1, contracted=1, total=2, ages=(0, 0, 0, 0, 1, 1), name="A"):
    return (code, name, "2.Primaria", "2.Privada", "CUSCO", "P", "D", "2.Rural", men, women, tenured, contracted, total, *ages)


def billing_row(company, cut_off, supplies, consumption, month="202001"):
    return (month, "20200201", cut_off, company, "X", "PRIVADAS", 1, "BT5", " Residencial", "S1", supplies, consumption)


def test_census_checks(spark, tmp_path):
    rows = [census_row(1), census_row(1), census_row(2), census_row(2, name="B"), census_row(3, men=5),
            census_row(4, men=None), census_row(5, contracted=0), census_row(6, ages=(9, 0, 0, 0, 0, 0))]
    folder = write_tables(spark, tmp_path, {SCHOOL_CENSUS: rows})
    got = school_checks.validate_school_census(spark, folder, f"{folder}/out").orderBy("cod_mod").collect()
    failed = [(r.cod_mod, [c for c in school_checks.CHECKS if r[c]]) for r in got]
    assert failed == [(2, ["conflicting_code"]), (2, ["conflicting_code"]), (3, ["wrong_sex_total"]),
                      (4, ["missing_value"]), (5, ["wrong_contract_total"]), (6, ["wrong_age_total"])]
    assert [r.cod_mod for r in spark.read.parquet(f"{folder}/out/accepted").collect()] == [1, 1]


def test_schools_with_more_contracted_than_tenured_teachers(spark, tmp_path):
    rows = [census_row(1, tenured=1, contracted=4), census_row(2, tenured=4, contracted=1), census_row(3)]
    folder = write_tables(spark, tmp_path, {SCHOOL_CENSUS: rows})
    assert [tuple(r) for r in schools.contract_majority_schools(spark, folder).collect()] == [
        ("A", "CUSCO", "2.Privada", 1, 4)]


def test_worst_kilometre_comes_first(spark, tmp_path):
    report = lambda road, km, deaths, hurt: ("20200101", "LIMA", "CHOQUE", road, km, deaths, hurt, "08:30")
    folder = write_tables(spark, tmp_path, {ROAD_ACCIDENTS: [
        report("pe-22", "7", "0", "1"), report("PE-22 ", "7+500", "0", "1"), report("PE-22", "9", "2", "0"),
        report("PE-22", "km 9", "5", "5"), report(None, "9", "5", "5"), report("LO-1", "3", "0", "0")]})
    got = road_hotspots.road_accident_hotspots(spark, folder).orderBy("road", "road_rank").collect()
    assert [tuple(r) for r in got] == [("LO-1", 3, 1, 0, 0, 0, 1, 0.0), ("PE-22", 9, 1, 2, 0, 6, 1, 0.75),
                                       ("PE-22", 7, 2, 0, 2, 2, 2, 1.0)]


def test_episodes_cross_new_year_and_end_at_gaps(spark, tmp_path):
    def event(day, energy):
        return (day, 120000, day, "040101", day // 10000, "AREQUIPA", "C", "VT", 1.0, 1.0, energy, "MISTI")
    quiet = [event(day, 1.0) for year in (2019, 2020) for day in range(year * 10000 + 601, year * 10000 + 621)]
    strong = [event(20191231, 90.0), event(20200101, 50.0), event(20200101, 50.0), event(20200103, 95.0)]
    folder = write_tables(spark, tmp_path, {SEISMIC_EVENTS: quiet + strong})
    got = unrest.seismic_energy_episodes(spark, folder).orderBy("start_day").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2019, 12, 31), dt.date(2020, 1, 1), 2, 190.0, 3, dt.date(2020, 1, 1), 100.0),
        (dt.date(2020, 1, 3), dt.date(2020, 1, 3), 1, 95.0, 1, dt.date(2020, 1, 3), 95.0)]


def test_market_share_counts_only_the_latest_version_of_a_line(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {POWER_BILLING: [
        billing_row("A", "20200131", 100, 9.0), billing_row("A", "20200630", 10, 3.0), billing_row("B", None, 10, 1.0)]})
    got = company_market_share(spark, folder).orderBy("market_rank").collect()
    assert [tuple(r) for r in got] == [("2020", "Residencial", "A", 30.0, 75.0, 1, 6250.0),
                                       ("2020", "Residencial", "B", 10.0, 25.0, 2, 6250.0)]


def test_older_version_arriving_late_does_not_replace_a_newer_one(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for wave, row in enumerate([billing_row("A", "20200630", 10, 3.0), billing_row("A", "20200131", 100, 9.0)]):
        spark.createDataFrame([row], BILLING_SCHEMA).write.parquet(f"{landing}/{wave}")
        run_to_end(jobs.billing_stream_current_lines(spark, landing, table, checkpoint))
    assert [(r.FECHA_CORTE, r.SUMINISTROS) for r in jobs.read_current_lines(spark, table).collect()] == [("20200630", 10)]


def test_totals_follow_a_job_with_a_new_checkpoint(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    for wave, checkpoint in enumerate(["first", "first", "second"]):
        spark.createDataFrame([("20200101", "LIMA", "CHOQUE", "PE", "1", "1", "0", "08:30")], ACCIDENTS_SCHEMA
                              ).write.parquet(f"{landing}/{wave}")
        run_to_end(jobs.accidents_stream_department_totals(spark, landing, table, str(tmp_path / checkpoint)))
    assert [r.accident_count for r in jobs.read_department_mode_totals(spark, table).collect()] == [3]
