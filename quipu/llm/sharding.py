"""Shards of nearly equal bytes by sampled splitters.

A size-weighted sample of keys gives the boundaries of key ranges that hold about as many bytes each.  Ranges that turn
out overfull are subdivided, every range is summed on its own, and shards are cut from the ranges laid end to end.  The
key is a hash of the text, so copies of a text stay together unless they overfill a range.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.store import documents, stored

SHARDS = 16
RANGES = 16  # key ranges for each shard
SAMPLE = 32  # sampled keys for each range, on average
LARGE = 64  # texts whose copies fill more than this part of a shard are placed first; there are at most SHARDS * LARGE
MOST_ROWS = 1_000_000  # rows that one task numbers, about


def _splitters(texts: DataFrame, total: int, ranges: int, seed: int) -> np.ndarray:
    """Boundaries between key ranges from a sample of about ``ranges * SAMPLE`` keys, drawn in proportion to size."""
    chance = F.col("size") * (ranges * SAMPLE / total)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)) / float(1 << 30) < chance
    keys = np.sort([r.key for r in texts.where(drawn).select("key").collect()])
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else np.zeros(0, np.int64)


def _place(sizes: list[tuple[tuple, int]], shards: int) -> tuple[dict[tuple, int], list[int]]:
    """Deal named sizes, largest first, to the emptiest shard; also returns the shards' loads."""
    heap, where, loads = [(0, s) for s in range(shards)], {}, [0] * shards
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        where[name], loads[shard] = shard, load + size
        heapq.heappush(heap, (load + size, shard))
    return where, loads


def _room(loads: list[int], rest: int) -> np.ndarray:
    """How ``rest`` more bytes fill the shards to one level, as far as their loads allow."""
    ordered = np.sort(np.array(loads, float))
    levels = (rest + np.cumsum(ordered)) / np.arange(1, len(loads) + 1)
    level = levels[np.flatnonzero(levels >= ordered)[-1]]
    return np.maximum(0, level - np.array(loads, float))


def _placed_in_ranges(texts: DataFrame, total: int, bounds: np.ndarray, ranges: int, seed: int) -> DataFrame:
    """The shard and the place in the order of all texts for each of ``texts`` (``key``, ``size``, ``n`` copies)."""
    splitters = _splitters(texts, total, ranges, seed)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    ranged = texts.withColumn("range", range_of("key"))
    # A row for each range, so the side that is broadcast has a size fixed by the parameters.
    parts = ranged.groupBy("range").agg(F.greatest(F.ceil(F.sum("size") * (ranges / 2 / total)),
                                                   F.ceil(F.count(F.lit(1)) / MOST_ROWS)).alias("parts"))
    dealt = stored(ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("key"), F.col("parts"))), "dealt")
    laid = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.sum("n").alias("rows")).select(
        "range", "part", F.coalesce(F.sum("bytes").over(laid), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(laid), F.lit(0)).alias("rows_before"))
    own = Window.partitionBy("range", "part").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(own), F.lit(0))
    last = int(np.flatnonzero(np.diff(bounds, prepend=0) > 0)[-1]) if bounds[-1] > 0 else 0
    shard = F.least(F.size(F.filter(F.array(*map(F.lit, bounds.tolist())), lambda b: b <= F.col("middle"))), F.lit(last))
    return stored(dealt.join(starts, ["range", "part"]).select(
        "key", "n", (F.col("bytes_before") + so_far("size") + F.col("size") / 2).alias("middle"),
        (F.col("rows_before") + so_far("n")).alias("place")).withColumn("shard", shard), "cut")


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = 23, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Give every row of ``docs`` a ``shard`` and its ``slot`` there, so that shards hold nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` (0 for null and empty texts), ``shard``
    and ``slot`` (0, 1, ... in each shard).  Rows with equal texts, null and empty ones among them, share a shard unless
    they are larger than a shard's share.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = stored(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row")), "records")
    texts = stored(records.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "texts")
    total = texts.agg(F.sum("size")).first()[0] or 1

    # Large texts are dealt one by one.  Their rows are numbered in pieces, and only those of a text that is larger than
    # a shard's share may go to different shards.
    large, divided = (F.col("size") * (shards * LARGE) > total) | (F.col("n") > MOST_ROWS), F.col("size") * shards > total
    pieces = texts.where(large).select("key", divided.alias("divided"), F.greatest(
        F.ceil(F.col("n") / MOST_ROWS), F.when(divided, F.ceil(F.col("size") * (4 * shards / total))).otherwise(1)).alias("pieces"))
    heavy = stored(records.join(F.broadcast(pieces), "key").withColumn(
        "piece", F.pmod(F.xxhash64("row"), F.col("pieces"))), "large")
    found = heavy.groupBy("key", "divided", "piece").agg(F.sum("size"), F.count(F.lit(1))).collect()
    sizes: dict[tuple, int] = {}
    for key, apart, piece, size, _ in found:
        name = (key, piece if apart else -1)
        sizes[name] = sizes.get(name, 0) + size
    where, loads = _place(list(sizes.items()), shards)

    cut = _placed_in_ranges(texts.where(~large), total, np.cumsum(_room(loads, total - sum(loads))), shards * RANGES, seed)
    firsts = {r.shard: (r.first, r.rows) for r in cut.groupBy("shard").agg(
        F.min("place").alias("first"), F.sum("n").alias("rows")).collect()}
    first = F.element_at(F.array(*[F.lit(firsts.get(s, (0, 0))[0]) for s in range(shards)]), F.col("shard") + 1)
    among = lambda *columns: F.row_number().over(Window.partitionBy(*columns).orderBy("row")) - 1
    columns = ["id", "size", "text_crc32", "shard"]
    placed = records.join(cut.select("key", "shard", (F.col("place") - first).alias("start")), "key").select(
        *columns, (F.col("start") + among("key")).cast("long").alias("slot"))

    filled, starts = {s: firsts.get(s, (0, 0))[1] for s in range(shards)}, []
    for key, apart, piece, _, rows in sorted(found):
        shard = where[key, piece if apart else -1]
        starts.append((key, piece, shard, filled[shard]))
        filled[shard] += rows
    alone = docs.sparkSession.createDataFrame(starts, "key long, piece long, shard int, start long")
    return placed.unionByName(heavy.join(F.broadcast(alone), ["key", "piece"]).select(
        *columns, (F.col("start") + among("key", "piece")).cast("long").alias("slot"))).withColumnRenamed("id", id_column)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return sharded(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
