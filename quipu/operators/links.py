"""Groups of items that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.sources.written import written_once


def linked_groups(links: DataFrame) -> DataFrame:
    """``(item, least)`` for every item of ``links`` (columns ``u`` and ``v``): the smallest item that links lead to.

    Each pass takes over the smallest item known to any neighbour and then the one known to that item, so long chains
    shorten by half.
    """
    pairs = written_once(links.select("u", "v").unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    known = written_once(pairs.groupBy(F.col("u").alias("item")).agg(F.min(F.least("u", "v")).alias("least")))
    moved = True
    while moved:
        near = pairs.join(known, F.col("v") == F.col("item")).groupBy("u").agg(F.min("least").alias("near"))
        far = known.select(F.col("item").alias("via"), F.col("least").alias("far"))
        known = written_once(known.join(near, F.col("item") == F.col("u")).join(far, F.col("least") == F.col("via")).select(
            "item", F.least("least", "near", "far").alias("least"), (F.least("near", "far") < F.col("least")).alias("moved")))
        moved = known.agg(F.bool_or("moved")).first()[0]
        known = known.drop("moved")
    return known
