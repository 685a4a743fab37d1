"""Names that differ in a few characters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quipu.sources.written import written_once


@F.pandas_udf(StringType())
def decomposed(names: pd.Series) -> pd.Series:
    """Accented letters as a letter and its marks."""
    return names.str.normalize("NFD")


def name_key(name: str) -> F.Column:
    """A name in capitals without accents, its words of letters and digits parted by single spaces."""
    plain = F.upper(F.regexp_replace(decomposed(F.col(name)), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def similar_names(names: DataFrame, within: list[str], item: str, name: str = "name", part: int = 10) -> DataFrame:
    """Links ``u`` and ``v`` between the items of different names in the same group of ``within`` that are nearly equal.

    They differ by at most one ``part``-th of the longer one's length, in single characters inserted, deleted or replaced.
    The longer name is cut into one piece more than edits are allowed, so one of its pieces stands unchanged in the other.
    With ``i`` pieces before it that piece has moved by at most ``i`` places from the start, and by no more places from the
    end than there are pieces after it; only names that share such a piece are compared.  ``names`` holds each name of a
    group once, with its ``item``.
    """
    several = names.groupBy(*within).agg(F.min(name).alias("low"), F.max(name).alias("high")).where("low < high")
    size = F.length(name)
    held = written_once(names.where(size >= part - 1).join(several, within, "left_semi").select(
        F.xxhash64(*within).alias("place"), F.col(item).alias("item"), F.col(name).alias("name"), size.alias("size")))
    first, after = "piece * longer div (edits + 1)", "(piece + 1) * longer div (edits + 1)"

    def pieces(rows: DataFrame) -> DataFrame:
        """Every piece of a name with ``longer`` characters, from ``first`` to ``after``."""
        return rows.withColumn("edits", F.expr(f"int(longer div {part})")).where("longer - size <= edits and edits > 0").select(
            "*", F.explode(F.expr("sequence(0, edits)")).alias("piece")).withColumns(
            {"first": F.expr(f"int({first})"), "n": F.expr(f"int({after} - {first})")})

    key = F.expr("xxhash64(place, longer, piece, substring(name, at + 1, n))").alias("key")
    own = pieces(held.withColumn("longer", F.col("size"))).withColumn("at", F.col("first")).select(
        key, F.col("item").alias("v"), F.col("name").alias("other"), "edits")
    longest = f"int(size * {part} div {part - 1})"
    moved = pieces(held.withColumn("longer", F.explode(F.expr(f"sequence(size, {longest})")))).withColumns({
        "least": F.expr("greatest(0, first - piece, first + size - longer - (edits - piece))"),
        "most": F.expr("least(size - n, first + piece, first + size - longer + (edits - piece))")}).where(
        "least <= most").withColumn("at", F.explode(F.expr("sequence(least, most)"))).select(
        key, F.col("item").alias("u"), "name", "size")
    # Two names of one length meet both ways round.
    return moved.join(own, "key").where(
        "(size < length(other) or name < other) and levenshtein(name, other, edits) >= 0").select("u", "v").distinct()
