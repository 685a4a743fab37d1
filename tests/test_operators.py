import datetime as dt

from pyspark.sql import functions as F
from quipu.operators.relational import extract_dimension, first_row_per_key, run_sql, star_join
from quipu.operators.sampling import assign_keyed_split, keyed_draw, keyed_sample
from quipu.operators.timeseries import with_annual_baseline, with_previous_period


def test_first_row_per_key_takes_one_whole_row(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, "a", "y"), (2, None, "z"), (1, "a", "y")],
                               "k int, p string, q string")
    got = sorted(tuple(r) for r in first_row_per_key(df, "k").collect())
    assert got == [(1, "a", "y"), (2, None, "z")]
    got = sorted(tuple(r) for r in first_row_per_key(df, "k", order_by=["q"]).collect())
    assert got == [(1, "b", "x"), (2, None, "z")]


def test_dimension_fan_out_doubles_facts(spark):
    dim = spark.createDataFrame([("A", "one"), ("A", "uno"), ("B", "two")], "code string, name string")
    fact = spark.createDataFrame([("A", 1.0), ("C", 2.0)], "code string, v double")
    joined = star_join(fact, [(extract_dimension(dim, ["code", "name"]), "code")])
    assert sorted(r["name"] for r in joined.collect()) == ["one", "uno"]


def test_previous_period_does_not_bridge_gaps(spark):
    totals = spark.createDataFrame([("2024-01", 1.0), ("2024-02", 2.0), ("2024-04", 4.0)], "m string, t double")
    prev = F.date_format(F.add_months(F.to_date(F.concat("m", F.lit("-01"))), -1), "yyyy-MM")
    got = sorted(tuple(r) for r in with_previous_period(totals, "m", "t", prev).collect())
    assert got == [("2024-02", 2.0, 1.0)]


def test_annual_baseline(spark):
    daily = spark.createDataFrame([(dt.date(2023, 1, 1), 1.0), (dt.date(2023, 5, 1), 3.0), (dt.date(2024, 1, 1), 5.0)],
                                  "day date, total_energy double")
    got = sorted((r["year"], r["mean_daily_energy"]) for r in with_annual_baseline(daily).collect())
    assert got == [(2023, 2.0), (2023, 2.0), (2024, 5.0)]


def test_keyed_sample_is_reproducible_and_partition_free(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    one = {r.k for r in keyed_sample(df.coalesce(1), 0.1, ["k"], seed=12345).collect()}
    many = {r.k for r in keyed_sample(df.repartition(7), 0.1, ["k"], seed=12345).collect()}
    assert one == many and 1700 < len(one) < 2300
    split = assign_keyed_split(df, 0.7, ["k"], seed=1)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert abs(counts["train"] - 14000) < 400
    draws = [r[0] for r in df.select(keyed_draw(["k"], 5)).limit(100).collect()]
    assert all(0 <= d < 1 for d in draws)


def test_run_sql_binds_dataframes(spark):
    staff = spark.createDataFrame([(1, 3), (2, 5)], "cod_mod long, total long")
    got = run_sql(spark, "SELECT sum(total) AS t FROM {staff} WHERE total > {low}", staff=staff, low=2).first()
    assert got["t"] == 8


def test_lenient_csv_skips_unreadable_required_fields(spark, tmp_path):
    from pyspark.sql import types as T

    from quipu.sources.csv import read_csv_lenient, write_csv
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("TIPO,DURACION\nVT,1.5\nLH,x\nVT,\n VT,2\n", encoding="utf-8")
    schema = T.StructType([T.StructField("TIPO", T.StringType()), T.StructField("DURACION", T.DoubleType())])
    rows = [tuple(r) for r in read_csv_lenient(spark, str(tmp_path / "in"), schema, ["DURACION"]).collect()]
    assert sorted(rows) == [(" VT", 2.0), ("VT", 1.5)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "out"))
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).schema(schema)
            .csv(str(tmp_path / "out")))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_growth_per_series(spark):
    from quipu.operators.timeseries import growth_ranking
    totals = spark.createDataFrame([("A", "2024-01", 1.0), ("A", "2024-02", 3.0), ("B", "2024-01", 4.0),
                                    ("B", "2024-02", 2.0), ("B", "2024-03", 2.0)], "s string, m string, t double")
    prev = F.date_format(F.add_months(F.to_date(F.concat("m", F.lit("-01"))), -1), "yyyy-MM")
    pairs = with_previous_period(totals, "m", "t", prev, series=["s"])
    got = sorted((r["s"], r["m"], r["growth_pct"], r["rank"])
                 for r in growth_ranking(pairs, "m", "t", series=["s"]).collect())
    assert got == [("A", "2024-02", 200.0, 1), ("B", "2024-02", -50.0, 2), ("B", "2024-03", 0.0, 1)]


def test_dataframe_level_cleaning(spark):
    from quipu.operators.cleaning import combine_date_time, extract_hour, normalize_text, parse_dates
    df = spark.createDataFrame([("  lima ", "20240115", 20240101, 5, "08:30"),
                                (None, "20240230", 20240101, 250000, "8:30")],
                               "dep string, d string, fd long, ft long, h string")
    out = normalize_text(df, ["dep"], upper=True, nbsp=True)
    assert [r["dep"] for r in out.collect()] == ["LIMA", None]
    dates = [r["d"] for r in parse_dates(df, ["d"]).collect()]
    assert dates == [dt.date(2024, 1, 15), None]
    stamps = combine_date_time(df, "fd", "ft", "ts")
    assert "fd" not in stamps.columns
    assert [r["ts"] for r in stamps.collect()] == [dt.datetime(2024, 1, 1, 0, 0, 5), None]
    assert [r["h"] for r in extract_hour(df, "h").collect()] == [8, 0]


def test_template_lines(spark, tmp_path):
    from quipu.sources.text import write_text
    df = spark.createDataFrame([("LIMA", "CHOQUE", 3), (None, "N.I.", 0)], "d string, m string, n long")
    write_text(df, str(tmp_path / "t"), "(({d},{m}),{n})", single_file=True)
    text = "".join(p.read_text() for p in (tmp_path / "t").glob("part-*"))
    assert sorted(text.split()) == ["((LIMA,CHOQUE),3)", "((null,N.I.),0)"]


def test_partitioned_sinks_prune_on_read(spark, tmp_path):
    from quipu.sources.csv import write_csv
    from quipu.sources.tables import write_table
    df = spark.createDataFrame([(2023, "a"), (2024, "b"), (2024, "c")], "year int, v string")
    write_table(df, str(tmp_path / "t"), partition_by=["year"])
    assert sorted(p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("year=")) == ["year=2023",
                                                                                             "year=2024"]
    pruned = spark.read.parquet(str(tmp_path / "t")).where("year = 2024")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and pruned.count() == 2
    write_csv(df, str(tmp_path / "c"), partition_by=["year"])
    assert (tmp_path / "c" / "year=2023").is_dir()
