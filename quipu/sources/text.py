"""Text reports: one line per result row.

Lines are built on the JVM (``concat_ws`` / ``format_string``) and written with
the text writer.  ``single_file`` gathers a small report into one file; it is
meant for aggregated results (a few thousand lines), never for row-level data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field(col: str | Column) -> Column:
    """A value as report text; null prints as ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def key_value_line(keys: list[str], values: list[str]) -> Column:
    """``k1,k2<TAB>v1,v2`` - the layout of key/value job output."""
    return F.concat_ws("\t", F.concat_ws(",", *[field(k) for k in keys]),
                       F.concat_ws(",", *[field(v) for v in values]))


def write_lines(df: DataFrame, path: str, line: Column, single_file: bool = False,
                mode: str = "errorifexists") -> None:
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_key_value_lines(df: DataFrame, path: str, keys: list[str], values: list[str],
                          single_file: bool = True) -> None:
    write_lines(df, path, key_value_line(keys, values), single_file=single_file)


def template_line(template: str) -> Column:
    """A line from a template such as ``"({departamento},{modalidad})\t{total_deaths}"``: each
    ``{column}`` is replaced by that column's report text, everything else is kept literally."""
    parts = []
    position = 0
    for match in re.finditer(r"\{(\w+)\}", template):
        if match.start() > position:
            parts.append(F.lit(template[position:match.start()]))
        parts.append(field(match.group(1)))
        position = match.end()
    if position < len(template):
        parts.append(F.lit(template[position:]))
    return F.concat(*parts) if parts else F.lit("")


def write_text(df: DataFrame, path: str, template: str, single_file: bool = False) -> None:
    """Write one line per row of ``df`` laid out by ``template`` (see ``template_line``)."""
    write_lines(df, path, template_line(template), single_file=single_file)
