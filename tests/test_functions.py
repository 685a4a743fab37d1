import datetime as dt

from quipu.functions import (event_timestamp, event_timestamp_from_numbers, leading_hour, lenient_whole_number,
                             nbsp_to_space, previous_month_text, strip_unicode_space, trim_spaces_upper,
                             yyyymmdd_to_date)


def column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_lenient_whole_number(spark):
    df = column(spark, ["2", "N.I.", None, "1.5", " 1", "-", "", "2.0", "1.0"])
    assert values(df, lenient_whole_number("v")) == [2, 0, 0, 1, 1, 0, 0, 2, 1]


def test_leading_hour(spark):
    df = column(spark, ["08:30", "8:30", "N.I.", None, "24:10", "7", ""])
    assert values(df, leading_hour("v")) == [8, 0, 0, 0, 24, 7, 0]


def test_event_timestamp_pads_and_rejects(spark):
    df = spark.createDataFrame([(20240101, 5), (20240101, 250000), (20240101, 1234567), (20230231, 0),
                                (202301, 1), (None, 1), (20240101, None), (20240101, 60), (20240101, 6000)],
                               "d long, t long")
    got = values(df, event_timestamp("d", "t"))
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 5)] + [None] * 8


def test_event_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(20240310, 23000)], "d long, t long")
        assert values(df, event_timestamp("d", "t")) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_yyyymmdd_to_date(spark):
    df = column(spark, ["20240115", "20230231", "2020-07-14", "0", "", None, "2024011"])
    assert values(df, yyyymmdd_to_date("v")) == [dt.date(2024, 1, 15)] + [None] * 6


def test_unicode_trim_and_nbsp(spark):
    df = column(spark, ["a\u00a0b\u00a0\t", None, "  x y ", "\u00a0LDN "])
    assert values(df, strip_unicode_space(nbsp_to_space("v"))) == ["a b", None, "x y", "LDN"]
    assert values(df, strip_unicode_space("v")) == ["a\u00a0b", None, "x y", "LDN"]


def test_trim_spaces_upper_keeps_nbsp(spark):
    df = column(spark, ["  lima ", "río", "Lima\u00a0", None])
    assert values(df, trim_spaces_upper("v")) == ["LIMA", "RÍO", "LIMA\u00a0", None]


def test_previous_month(spark):
    df = column(spark, ["202401", "202312"])
    assert values(df, previous_month_text("v", "yyyyMM")) == ["202312", "202311"]
    df2 = column(spark, ["2024-01", "2024-03"])
    assert values(df2, previous_month_text("v", "yyyy-MM")) == ["2023-12", "2024-02"]


def test_numeric_event_timestamp_agrees_with_text_version(spark):
    rows = [(20240101, 5), (20240101, 250000), (20240101, 1234567), (20230231, 0), (202301, 1), (None, 1),
            (20240101, None), (20240101, 60), (20240101, 6000), (20240229, 235959), (-20240101, 5), (20240101, -5)]
    df = spark.createDataFrame(rows, "d long, t long")
    numeric = values(df, event_timestamp_from_numbers("d", "t"))
    text = values(df, event_timestamp("d", "t"))
    assert numeric == text
    assert numeric[0] == dt.datetime(2024, 1, 1, 0, 0, 5) and numeric[9] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_unicode_trim_covers_white_space(spark):
    # Ideographic and no-break spaces are white space; a zero-width space is not.
    df = column(spark, ["\u3000\u00a0x y\u2003 \u00a0", "\u200bz"])
    assert values(df, strip_unicode_space("v")) == ["x y", "\u200bz"]
