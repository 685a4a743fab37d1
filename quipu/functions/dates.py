"""Dates and times stored as digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Exactly eight digits read as ``yyyyMMdd``; anything else, or a day that does not exist, is null."""
    text = _col(c).cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.call_function("try_to_date", text, F.lit("yyyyMMdd")))


def event_timestamp(date_digits: str | Column, time_digits: str | Column) -> Column:
    """A zone-less timestamp from a ``yyyyMMdd`` date and an ``HHmmss`` time whose leading zeros were lost.

    The time is left-padded to six digits.  Null is returned when either part is
    null or negative, the date is not exactly eight digits, the time has more
    than six digits, or the fourteen digits are not a real date and time
    (hour at most 23, minute and second at most 59).
    """
    d = _col(date_digits).cast("string")
    t = _col(time_digits).cast("string")
    valid = d.rlike("^[0-9]{8}$") & t.rlike("^[0-9]{1,6}$")
    digits = F.concat(d, F.lpad(t, 6, "0"))

    def part(start: int, length: int) -> Column:
        return digits.substr(start, length).cast("int")

    # Built from its fields, so the result never depends on the session time zone.
    stamp = F.call_function("try_make_timestamp_ntz", part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                            part(11, 2), part(13, 2))
    return F.when(valid & (part(13, 2) < 60), stamp)


def event_timestamp_from_numbers(date_number: str | Column, time_number: str | Column) -> Column:
    """The same timestamp as ``event_timestamp``, from integer columns, by arithmetic.

    ``yyyyMMdd`` must lie in [10000101, 99991231] (exactly eight digits) and
    ``HHmmss`` in [0, 999999] (at most six digits); the date and time fields are
    taken with integer division, so no text is built for each row.
    """
    d = _col(date_number).cast("bigint")
    t = _col(time_number).cast("bigint")
    valid = d.between(10000101, 99991231) & t.between(0, 999999) & (t % 100 < 60)
    stamp = F.call_function("try_make_timestamp_ntz", (d / 10000).cast("int"), (d / 100 % 100).cast("int"),
                            (d % 100).cast("int"), (t / 10000).cast("int"), (t / 100 % 100).cast("int"),
                            (t % 100).cast("int"))
    return F.when(valid, stamp)


def month_text(ts: str | Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def previous_month_text(month: str | Column, fmt: str = "yyyyMM") -> Column:
    """The calendar month before a month written as ``fmt`` text (December before January), same layout."""
    first_day = F.call_function("try_to_date", F.concat(_col(month), F.lit("01" if fmt == "yyyyMM" else "-01")),
                                F.lit(fmt + ("dd" if fmt == "yyyyMM" else "-dd")))
    return F.date_format(F.add_months(first_day, -1), fmt)
