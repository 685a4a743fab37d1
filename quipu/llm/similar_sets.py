"""Groups of items whose sets of shingles are alike, found through shared bucket keys and confirmed on the full sets.

Items that share a bucket are candidates.  Comparing all pairs of a bucket would cost the square of its size, so:

1. every item is compared with its bucket's smallest item, and confirmed links are joined into components;
2. what a bucket still holds outside its main component is compared with the bucket's other components, in
   blocks of items, so pairs are never rows.

Every pair of a bucket is therefore either in one component or was compared and found unlike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.llm.components import components
from quipu.llm.store import stored

DENSE_VALUES = 10_000  # values of a block up to which all its pairs are compared at once
BLOCK_ITEMS = 64  # items of a bucket that are compared together with another such block


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def _common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Common values of every set of ``one`` with every set of ``two``, as a product of membership tables."""
    names, places = np.unique(np.concatenate(one + two), return_inverse=True)
    table = np.zeros((len(one) + len(two), len(names)), np.float32)
    table[np.repeat(np.arange(len(table)), [len(s) for s in one + two]), places] = 1
    return table[:len(one)] @ table[len(one):].T


def _alike(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def _confirm_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_u").to_pylist(), batch.column("set_v").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                short, long = sorted((len(x), len(y)))
                keep.append(100 * short >= percent * long and bool(_alike(_overlap(x, y), len(x), len(y), percent)))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return run


def _compare_blocks(percent: int):
    """Links between a block's items outside the main component and another block, one for each component met."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            us, vs, seen = [], [], set()
            for rest, block in zip(batch.column("rest"), batch.column("block")):
                block = block.as_py()
                sets = [np.frombuffer(m["shingles"], np.uint64) for m in block]
                sizes = np.array([len(s) for s in sets])
                starts = np.cumsum(sizes) - sizes
                values, groups = np.concatenate(sets), np.array([m["component"] for m in block])
                rest = rest.as_py()
                if len(values) <= DENSE_VALUES and len(rest) > 1:
                    own = [np.frombuffer(x["shingles"], np.uint64) for x in rest]
                    hits = _alike(_common(own, sets), np.array([len(o) for o in own])[:, None], sizes, percent)
                    hits &= groups != np.array([x["component"] for x in rest])[:, None]
                    for a, b in zip(*np.nonzero(hits)):
                        if (a, groups[b]) not in seen:
                            seen.add((a, groups[b]))
                            us.append(rest[a]["item"])
                            vs.append(block[b]["item"])
                    seen.clear()
                    continue
                for x in rest:
                    own = np.frombuffer(x["shingles"], np.uint64)
                    if not len(own) or (groups == x["component"]).all():
                        continue
                    at = np.searchsorted(own, values)
                    at[at == len(own)] = 0
                    common = np.add.reduceat((own[at] == values).astype(np.int64), starts)
                    hits = np.flatnonzero(_alike(common, len(own), sizes, percent) & (groups != x["component"]))
                    for i in hits[np.unique(groups[hits], return_index=True)[1]]:
                        us.append(x["item"])
                        vs.append(block[i]["item"])
            yield pa.RecordBatch.from_arrays([pa.array(us, pa.int64()), pa.array(vs, pa.int64())], ["u", "v"])
    return run


def similar_groups(keys: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``(item, component)`` for every item linked with another; the component is the smallest item reachable.

    ``keys``: one row ``(key, item)`` for each bucket of each item.  ``sets_of`` takes a DataFrame of items and
    returns ``(item, shingles)``, the sorted distinct 64-bit hashes as bytes, never empty.  Two items are linked
    when their intersection is at least ``percent`` per cent of their union.
    """
    dealt = keys.repartition("key")  # one shuffle serves the aggregation and the join
    buckets = dealt.groupBy("key").agg(F.min("item").alias("pivot"), F.count(F.lit(1)).alias("n"),
                                       F.sum(F.xxhash64("item").bitwiseAND(2**40 - 1)).alias("content")).where("n > 1")
    members = stored(dealt.join(buckets, "key"), "bucket-members")
    pairs = members.where("item > pivot").select(F.col("item").alias("u"), F.col("pivot").alias("v")).distinct()
    sets = stored(sets_of(members.select("item").distinct()), "sets")
    side = lambda name: sets.select(F.col("item").alias(name), F.col("shingles").alias(f"set_{name}"))
    links = stored(pairs.join(side("u"), "u").join(side("v"), "v")
                   .mapInArrow(_confirm_pairs(percent), "u long, v long"), "confirmed")
    found = components(links)

    # Buckets with the same members are compared once.
    once = members.groupBy("pivot", "n", "content").agg(F.min("key").alias("key")).where("n > 2").select("key")
    named = members.join(once, "key").join(found, "item", "left").select(
        "key", "item", "pivot", "n", F.coalesce("component", "item").alias("component"))
    mixed = named.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("item") == F.col("pivot"), F.col("component"))).alias("main")).where("low < high")
    # With a single item outside the main component, of which the pivot was all, nothing is left to compare.
    parts = F.ceil(F.col("n") / BLOCK_ITEMS).cast("int")
    blocks = stored(named.join(mixed.select("key", "main"), "key").join(sets, "item").groupBy(
        "key", "main", parts.alias("parts"), F.pmod(F.hash("item"), parts).alias("part")).agg(
        F.collect_list(F.struct("item", "component", "shingles")).alias("block")), "blocks")
    # Each block is a key of its own, so the comparisons of a large bucket spread over tasks.
    rest = blocks.select("key", F.expr("filter(block, m -> m.component != main)").alias("rest"), "parts").where(
        "size(rest) > 0").select("key", "rest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    more = rest.join(blocks.select("key", "part", "block"), ["key", "part"]).select("rest", "block").mapInArrow(
        _compare_blocks(percent), "u long, v long")
    return components(found.select(F.col("item").alias("u"), F.col("component").alias("v")).unionAll(more))
