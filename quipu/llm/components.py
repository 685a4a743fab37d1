"""Connected components of a graph given as links, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.store import stored


def _pull(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the smallest item around ``u`` (itself included).

    ``upward`` moves the larger neighbours of ``u``, else ``u`` and its smaller neighbours move.
    """
    if upward:
        links = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = links.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("hub"), F.least("u", "least").alias("least"))
    moved = links.join(least, F.col("u") == F.col("hub"))
    if upward:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(
            least.select(F.col("hub").alias("u"), F.col("least").alias("v")))
    return moved.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(item, component)`` for every item in ``links`` (columns ``u`` and ``v``, in any direction).

    The component is the smallest item reachable.  Links are turned into stars around the smallest items by
    alternating two steps until nothing changes, which takes a number of passes that grows with the logarithm of
    the graph, not with its longest path.  A hub with very many neighbours is one row of the aggregated side of each
    join, so its neighbours may be spread over tasks.  Null and self links are ignored.
    """
    current = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                     .where("u > v").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")),
                            F.sum(F.hash("v", "u").cast("long"))).first()
        if state == seen:
            break
        seen = state
        current = stored(_pull(_pull(current, upward=True), upward=False), "stars")
    return current.select(F.col("u").alias("item"), F.col("v").alias("component")).unionAll(
        current.select(F.col("v").alias("item"), F.col("v").alias("component")).distinct())
