"""Lenient numbers from text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_whole_number(c: str | Column, default: int = 0) -> Column:
    """Text to an int: spaces trimmed, a decimal number gives its integer part
    (``'2.0'`` is 2, ``' 1'`` is 1), anything else (null, empty, ``N.I.``, ``-``) gives ``default``.

    Only digits with an optional sign and decimals count: a cast alone would also read ``5f`` or ``0x1p3``.
    """
    text = F.trim(_col(c).cast("string"))
    whole = F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text).try_cast("double").try_cast("int")
    return F.coalesce(whole, F.lit(default))


def leading_hour(c: str | Column, default: int = 0) -> Column:
    """The first two characters of a time text as an int, else ``default``.

    ``'08:30'`` is 8, ``'24:10'`` is 24, ``'7'`` is 7; ``'8:30'``, ``'N.I.'`` and null give ``default``.
    """
    return F.coalesce(_col(c).substr(1, 2).try_cast("int"), F.lit(default))
