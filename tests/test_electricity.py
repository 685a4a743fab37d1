import json
import os

import pytest
from pyspark.sql import functions as F

from quipu.plans import electricity
from quipu.sources.json_records import read_json_records, write_json_records
from tests.conftest import write_tables


def line(month="202401", company="LDN", name="Luz del Norte S.A.A.", group="PRIVADAS", tariff=10,
         tariff_name="BT5B Residencial", use="Residencial", system="SE1", supplies=10, consumption=100.0):
    return (month, month + "15", month + "28", company, name, group, tariff, tariff_name, use, system, supplies,
            consumption)


def test_code_with_two_names_fans_out(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"power_billing": [
        line(name="Luz del Norte S.A.A."), line(name="Luz del Norte S.A. ", company=" LDN")]})
    companies = electricity.company_dimension(spark, folder).collect()
    assert sorted(r["RAZON_SOCIAL"] for r in companies) == ["Luz del Norte S.A.", "Luz del Norte S.A.A."]
    grouped = electricity.consumption_by_group_use(spark, folder).first()
    assert (grouped["record_count"], grouped["total_consumption"]) == (4, 400.0)


def test_tariff_names_lose_no_break_spaces(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"power_billing": [
        line(tariff_name="BT5B\u00a0Residencial\u00a0", use=" Residencial")]})
    assert [tuple(r) for r in electricity.tariff_dimension(spark, folder).collect()] == [
        (10, "BT5B Residencial", "Residencial")]


def test_fact_fills_missing_measures(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"power_billing": [line(supplies=None, consumption=None)]})
    row = electricity.build_consumption_star(spark, folder).first()
    assert (row["SUMINISTROS"], row["PROMEDIO_CONSUMO"]) == (0, 0.0)


def test_json_arrays_round_trip(spark, tmp_path):
    # Made-up names with accents and a null field.
    rows = [(i, "Energía Cañón" if i % 2 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, name string").repartition(5)
    write_json_records(df, str(tmp_path / "j"))
    files = [f for f in os.listdir(tmp_path / "j") if f.startswith("part-")]
    text = "".join(open(tmp_path / "j" / f, encoding="utf-8").read() for f in files)
    assert "Energía Cañón" in text and '"name":null' in text
    for f in files:
        content = open(tmp_path / "j" / f, encoding="utf-8").read()
        if content.strip():
            assert isinstance(json.loads(content), list)
    back = read_json_records(spark, str(tmp_path / "j"), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("count", [0, 1, 4, 5, 8])
def test_json_arrays_of_bounded_length(spark, tmp_path, count):
    df = spark.range(count).select("id", F.lit("añ").alias("name")).coalesce(1)
    write_json_records(df, str(tmp_path / "j"), records_per_file=4)
    arrays = [json.loads(f.read_text("utf-8")) for f in (tmp_path / "j").glob("part-*")]
    assert sorted(len(a) for a in arrays) == {0: [0], 1: [1], 4: [4], 5: [1, 4], 8: [4, 4]}[count]
    back = read_json_records(spark, str(tmp_path / "j"), df.schema)
    assert sorted(r.id for r in back.collect()) == list(range(count))


def test_star_row_counts_read_arrays_back(spark, odd_dir):
    result = electricity.consumption_star_row_counts(spark, odd_dir)
    counts = {r["table_name"]: r["row_count"] for r in result.collect()}
    assert counts["fact"] == spark.read.parquet(f"{odd_dir}/power_billing.parquet").count()
    assert counts["companies"] == electricity.company_dimension(spark, odd_dir).count()


def test_top_residential_takes_the_largest(spark, odd_dir):
    top = [r["consumption"] for r in electricity.top_residential_consumption(spark, odd_dir).collect()]
    raw = electricity.read_billing_export(spark, odd_dir)
    star = electricity.joined_star(electricity.fact_rows(raw), electricity.company_rows(raw),
                                   electricity.tariff_rows(raw))
    best = sorted((r[0] for r in star.where("USO = 'Residencial' AND PROMEDIO_CONSUMO > 0")
                   .select("PROMEDIO_CONSUMO").collect()), reverse=True)[:10]
    assert top == best


def test_top_consumption_rows(spark, odd_dir):
    top = [r["PROMEDIO_CONSUMO"] for r in electricity.top_consumption_rows(spark, odd_dir).collect()]
    allv = sorted((r[0] for r in electricity.fact_rows(electricity.read_billing_export(spark, odd_dir))
                   .select("PROMEDIO_CONSUMO").collect()), reverse=True)
    assert top == allv[:3]


def test_json_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "Cañón"), (2, None)], "id long, name string")
    write_json_records(df, str(tmp_path / "l"), array=False)
    back = read_json_records(spark, str(tmp_path / "l"), df.schema, array=False)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Cañón"), (2, None)]
