"""Text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"  # no-break space

# The characters with the Unicode White_Space property (no-break spaces included).
UNICODE_WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                       "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: str | Column) -> Column:
    """Remove all Unicode white space (no-break spaces included) at both ends; inner text and null stay."""
    return F.trim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def nbsp_to_space(c: str | Column) -> Column:
    """Turn every no-break space (U+00A0) into an ordinary space."""
    return F.translate(_col(c), NBSP, " ")


def trim_spaces_upper(c: str | Column) -> Column:
    """Remove ordinary spaces (U+0020 only) at both ends, then upper-case with Unicode rules."""
    return F.upper(F.trim(_col(c)))
