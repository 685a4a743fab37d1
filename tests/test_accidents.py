import math

from quipu.plans import accidents
from tests.conftest import write_tables


def report(fecha="20230714", dep="LIMA", mode="CHOQUE", via="PE-1N", km="1", dead="0", hurt="0", hora="08:30"):
    return (fecha, dep, mode, via, km, dead, hurt, hora)


def test_fatality_rate_is_a_mean_of_ratios(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"road_accidents": [
        report(dead="1", hurt="0"), report(dead="0", hurt="0"), report(dead="1", hurt="3")]})
    row = accidents.fatality_rate_by_department(spark, folder).first()
    assert math.isclose(row["fatality_rate"], 1.25 / 3)
    assert math.isclose(row["fatality_pct"], 125 / 3)


def test_cleaning_keeps_every_row_and_groups_exactly(spark, tmp_path):
    rows = [report(dep="  LIMA "), report(dep="lima"), report(dep="Lima\u00a0"), report(dep=None),
            report(fecha="2020-07-14", dead="N.I.", hurt=" 1", hora="8:30"), report(fecha=None, dead="2.0")]
    folder = write_tables(spark, tmp_path / "t", {"road_accidents": rows})
    clean = accidents.clean_accidents(spark, folder)
    assert clean.count() == len(rows)
    totals = {(r["departamento"], r["modalidad"]): r["accident_count"]
              for r in accidents.accidents_by_department_mode(spark, folder).collect()}
    assert totals == {("LIMA", "CHOQUE"): 4, ("LIMA\u00a0", "CHOQUE"): 1, (None, "CHOQUE"): 1}
    assert sum(totals.values()) == len(rows)


def test_national_roads_match_in_any_case(spark, tmp_path):
    rows = [report(via="PE-1N"), report(via="pe-22"), report(via="Pe-1N"), report(via="LO-103"), report(via=None)]
    folder = write_tables(spark, tmp_path / "t", {"road_accidents": rows})
    assert [tuple(r) for r in accidents.modes_on_national_roads(spark, folder).collect()] == [("CHOQUE", 3)]


def test_severity_by_hour(spark, tmp_path):
    rows = [report(hora="08:30", dead="1", hurt="2"), report(hora="8:30", dead="0", hurt="4"),
            report(hora="24:10", dead="0", hurt="1")]
    folder = write_tables(spark, tmp_path / "t", {"road_accidents": rows})
    assert [tuple(r) for r in accidents.severity_by_hour(spark, folder).collect()] == [(0, 4.0), (8, 5.0), (24, 1.0)]


def test_july_sample_rows_are_july_rows(spark, odd_dir):
    clean = accidents.clean_accidents(spark, odd_dir)
    july = {tuple(r) for r in clean.where("month(fecha_accidente) = 7").collect()}
    sample = [tuple(r) for r in accidents.july_accident_sample(spark, odd_dir).collect()]
    assert set(sample) <= july
    n = clean.where("month(fecha_accidente) = 7").count()
    assert abs(len(sample) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2


def test_injury_statistics_median_within_rank_error(spark, odd_dir):
    values = sorted(r[0] for r in accidents.clean_accidents(spark, odd_dir).select("nro_heridos").collect())
    row = accidents.injury_statistics(spark, odd_dir).first()
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == row["approx_median_injuries"]]
    assert any(abs(r - n / 2) <= 0.01 * n for r in ranks)
    assert row["max_injuries"] == values[-1] and row["min_injuries"] == values[0]


def test_summary_agrees_with_the_separate_reports(spark, odd_dir):
    summary = {r["departamento"]: r for r in accidents.accident_department_summary(spark, odd_dir).collect()}
    deaths = {}
    for r in accidents.deaths_by_department_mode(spark, odd_dir).collect():
        deaths[r["departamento"]] = deaths.get(r["departamento"], 0) + r["total_deaths"]
    assert {k: v["total_deaths"] for k, v in summary.items()} == deaths


def test_semicolon_reports_are_read_as_text(spark, tmp_path):
    # Made-up report lines in the raw export layout.
    lines = ["FECHA;DEPARTAMENTO;MODALIDAD;CODIGO_VIA;KILOMETRO;FALLECIDOS;HERIDOS;HORA",
             "20230714; LIMA ;CHOQUE;PE-1N;123+500;1.0;2;08:30",
             "2020-07-14;cusco;DESPISTE;LO-103;;N.I.; 1;8:30"]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "reports.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    raw = accidents.read_accident_csv(spark, str(tmp_path / "csv"))
    assert all(f.dataType.simpleString() == "string" for f in raw.schema.fields)
    rows = [tuple(r) for r in accidents.clean_accident_rows(raw).orderBy("departamento").collect()]
    assert rows[0][1:] == ("CUSCO", "DESPISTE", "LO-103", None, 0, 1, 0)
    assert rows[1][1:] == ("LIMA", "CHOQUE", "PE-1N", "123+500", 1, 2, 8)


def test_injury_statistics_on_four_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"road_accidents": [report(hurt=h) for h in ("1", "2", "3", "10")]})
    row = accidents.injury_statistics(spark, folder).first()
    assert row["approx_median_injuries"] == 2
    assert math.isclose(row["stddev_injuries"], math.sqrt(50 / 3))
    assert (row["mean_injuries"], row["max_injuries"], row["min_injuries"]) == (4.0, 10, 1)


def _lines(folder):
    import glob
    return sorted(line for f in glob.glob(f"{folder}/**/part-*", recursive=True)
                  for line in open(f, encoding="utf-8").read().splitlines())


def test_written_report_lines(spark, tmp_path):
    rows = [report(dep="LIMA", dead="1", hurt="2", hora="08:30"), report(dep="LIMA", dead="1", hurt="0", hora="08:10")]
    folder = write_tables(spark, tmp_path / "t", {"road_accidents": rows})
    accidents.deaths_by_department_mode(spark, folder, output_dir=str(tmp_path / "deaths")).collect()
    assert _lines(tmp_path / "deaths") == ["((LIMA,CHOQUE),2)"]
    accidents.death_range_by_department(spark, folder, output_dir=str(tmp_path / "range")).collect()
    assert _lines(tmp_path / "range") == ["LIMA: de 1 a 1 fallecidos por accidente"]
    accidents.severity_by_hour(spark, folder, output_dir=str(tmp_path / "hour")).collect()
    assert _lines(tmp_path / "hour") == ["(8,4.0)"]
