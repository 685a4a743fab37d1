"""Projection, completeness and zero-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.functions.dates import event_timestamp, event_timestamp_from_numbers, yyyymmdd_to_date
from quipu.functions.numbers import leading_hour
from quipu.functions.text import nbsp_to_space, strip_unicode_space


def project_columns(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select, rename and reorder in one projection: ``{output name: input column or expression}``."""
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def fill_measures(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls of the given columns by their defaults, keeping column order and types."""
    return df.select([
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
        for c in df.columns])


def normalize_text(df: DataFrame, columns: list[str], upper: bool = False, nbsp: bool = False,
                   unicode_space: bool = False) -> DataFrame:
    """Trim text columns in place: ordinary spaces only, or all Unicode white space with
    ``unicode_space``; ``nbsp`` first turns no-break spaces into spaces; ``upper`` upper-cases."""
    def clean(c: str) -> Column:
        value = nbsp_to_space(c) if nbsp else F.col(c)
        value = strip_unicode_space(value) if unicode_space else F.trim(value)
        return F.upper(value) if upper else value

    return df.select([clean(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def parse_dates(df: DataFrame, columns: list[str], fmt: str = "yyyyMMdd") -> DataFrame:
    """Replace date columns written as ``fmt`` text or digits by dates; anything unreadable is null."""
    def parse(c: str) -> Column:
        if fmt == "yyyyMMdd":
            return yyyymmdd_to_date(c)
        return F.call_function("try_to_date", F.col(c).cast("string"), F.lit(fmt))

    return df.select([parse(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def combine_date_time(df: DataFrame, date: str, time: str, out: str, drop: bool = True) -> DataFrame:
    """Add ``out``, the zone-less timestamp of a ``yyyyMMdd`` date and an ``HHmmss`` time (leading
    zeros lost); null when either is missing or invalid.  The two source columns are dropped by default."""
    integral = {"tinyint", "smallint", "int", "bigint"}
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    if types[date] in integral and types[time] in integral:
        stamp = event_timestamp_from_numbers(date, time)
    else:
        stamp = event_timestamp(date, time)
    result = df.withColumn(out, stamp)
    return result.drop(date, time) if drop else result


def extract_hour(df: DataFrame, column: str, out: str | None = None, default: int = 0) -> DataFrame:
    """The first two characters of a time text as an int hour (``default`` when unreadable)."""
    return df.withColumn(out or column, leading_hour(column, default))
