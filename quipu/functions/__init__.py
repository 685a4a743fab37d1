"""Column expressions shared by the cleaning steps.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from quipu.functions.dates import (event_timestamp, event_timestamp_from_numbers, month_text, previous_month_text,
                                   yyyymmdd_to_date)
from quipu.functions.numbers import leading_hour, lenient_whole_number
from quipu.functions.text import nbsp_to_space, strip_unicode_space, trim_spaces_upper

__all__ = [
    "event_timestamp", "event_timestamp_from_numbers", "month_text", "previous_month_text", "yyyymmdd_to_date",
    "leading_hour", "lenient_whole_number",
    "nbsp_to_space", "strip_unicode_space", "trim_spaces_upper",
]
