"""Jobs compute from the files as they are now, whether Parquet or CSV."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from quipu.functions.numbers import lenient_whole_number
from quipu.operators.quantiles import exact_percentiles
from quipu.plans import accidents, electricity
from quipu.sources.csv import read_csv, read_csv_any_encoding, write_csv
from quipu.sources.tables import ACCIDENTS_SCHEMA, BILLING_SCHEMA
from tests.conftest import write_tables

ACCIDENT = ("20240105", "LIMA", "CHOQUE", "PE-1N", "1", "2", "3", "08:30")


def billing(company, use="Comercial"):
    return ("202401", "20240201", "20240131", company, f"EMPRESA {company}", "PRIVADAS", 1, "BT5B", use, "S1", 10, 5.0)


def _add_file(folder, other, name):
    """Copy the table's Parquet files in from outside Spark, as another process would."""
    source = f"{other}/{name}.parquet"
    for file in os.listdir(source):
        if file.endswith(".parquet"):
            shutil.copy(f"{source}/{file}", f"{folder}/{name}.parquet/new-{file}")


@pytest.mark.parametrize("job", [accidents.deaths_by_department_mode, accidents.death_range_by_department,
                                 accidents.injury_statistics, accidents.severity_by_hour])
def test_new_accident_files_count(spark, tmp_path, job):
    folder = write_tables(spark, tmp_path / "a", {"road_accidents": [ACCIDENT]})
    more = write_tables(spark, tmp_path / "b", {"road_accidents": [("20240105", "PUNO", "CHOQUE", "", "", "7", "9", "10:00")]})
    before = job(spark, folder).collect()
    _add_file(folder, more, "road_accidents")
    assert job(spark, folder).collect() != before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_companies_that_arrive_later_join(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "a", {"power_billing": [billing("AAA")]})
    more = write_tables(spark, tmp_path / "b", {"power_billing": [billing("BBB", "Industrial")]})
    assert electricity.consumption_by_group_use(spark, folder).count() == 1
    _add_file(folder, more, "power_billing")
    assert electricity.consumption_by_group_use(spark, folder).count() == 2


def test_jobs_start_from_csv(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "p", {"road_accidents": [ACCIDENT], "power_billing": [billing("AAA")]})
    os.makedirs(tmp_path / "c" / "road_accidents.csv")
    names = [f.name for f in ACCIDENTS_SCHEMA]
    (tmp_path / "c" / "road_accidents.csv" / "year 2024 #1.csv").write_text(
        ";".join(names[::-1] + ["EXTRA"]) + "\n" + ";".join(ACCIDENT[::-1] + ("x",)) + "\n")
    os.makedirs(tmp_path / "c" / "power_billing.csv")
    write_csv(spark.createDataFrame([billing("AAA")], BILLING_SCHEMA), str(tmp_path / "c" / "power_billing.csv" / "part"))
    for job in (accidents.clean_accidents, electricity.build_consumption_star):
        assert job(spark, str(tmp_path / "c")).collect() == job(spark, folder).collect()


def test_quoted_text_and_headers(spark, tmp_path):
    text = 'MODALIDAD,FECHA\n"I.E. ""SAN JOSÉ"", ANEXO",20240101\n'
    schema = ACCIDENTS_SCHEMA.__class__([ACCIDENTS_SCHEMA["FECHA"], ACCIDENTS_SCHEMA["MODALIDAD"]])
    for encoding in ("utf-8", "latin-1"):
        path = tmp_path / encoding
        path.mkdir()
        (path / "censo 2024%.csv").write_bytes(text.encode(encoding))
        assert [tuple(r) for r in read_csv_any_encoding(spark, str(path), schema).collect()] == [
            ("20240101", 'I.E. "SAN JOSÉ", ANEXO')]
    with pytest.raises(ValueError, match="DEPARTAMENTO"):
        read_csv(spark, str(tmp_path / "utf-8"), ACCIDENTS_SCHEMA)
    write_csv(read_csv(spark, str(tmp_path / "utf-8"), schema), str(tmp_path / "out"))
    written = "".join(p.read_text("utf-8") for p in (tmp_path / "out").glob("part-*"))
    assert '"I.E. ""SAN JOSÉ"", ANEXO"' in written


def test_only_plain_numbers_count(spark):
    texts = ["2.0", " 1", "-3", "5f", "3D", "0x1p3", "\t4", "N.I.", "", None, "1e2", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lenient_whole_number("t")).collect()] == [2, 1, -3, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_quantile_at_the_edge_of_a_tied_value(spark):
    # Half of the rows are 5, and the middle ranks lie where they end.
    df = spark.range(40_000).select(F.when(F.col("id") < 20_000, 5.0).otherwise(F.col("id") / 10).alias("x"))
    got = exact_percentiles(df, ["x"], [0.5, 0.75], collect_limit=50, grid=20)["x"]
    assert got == [(5.0 + 2000.0) / 2, pytest.approx(2999.925)]
