"""Exact search for the largest inner products, over buckets of vectors of similar length.

Vectors are dealt by length into buckets.  The bucket of the longest gives every query a score that its results must
reach.  For another bucket that score means a local threshold on the cosine: above 1 the query skips the bucket; if it
is high, one coordinate of a candidate already rules most of them out; if it is low, the candidates' lengths are
compared with the least length that can reach the score.  What is left is verified by whole products.

Queries travel in blocks, and only to buckets that are long enough for one of them.  Where all vectors are equally long
that leaves out none, and every block meets every bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.store import embeddings, stored
from quipu.llm.vectors import matrix, usable

BUCKET, BLOCK = 2048, 256  # vectors of a bucket, queries of a block
STEEP = 0.6  # local cosine threshold from which a coordinate prunes better than the length
_SLACK = 1e-9  # relative, for rounding
TOGETHER = 4  # buckets that a copy of a block of queries meets in one task, about
MOST_COPIES = 128  # of a block of queries, about; with more buckets each copy meets more of them
_PACKED = "longest double, ids binary, vectors binary, kind string, width int"


def _smallest(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    low, high = vectors.min(initial=0), vectors.max(initial=0)
    for kind in (np.int8, np.int16, np.int32):
        if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max:
            return vectors.astype(kind)
    return vectors


def _packed(size: int):
    """Rows that arrive by falling length, ``size`` at a time as one row."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        def row(table: pa.Table) -> pa.RecordBatch:
            vectors = _smallest(matrix(table.column("vector").combine_chunks()))
            return pa.RecordBatch.from_pylist([{
                "longest": table.column("length")[0].as_py(), "ids": table.column("id").to_numpy().tobytes(),
                "vectors": vectors.tobytes(), "kind": vectors.dtype.str, "width": vectors.shape[1]}], pa.schema([
                    ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("kind", pa.string()),
                    ("width", pa.int32())]))
        for part in parts:
            held.append(part)
            rows += part.num_rows
            while rows >= size:
                table = pa.Table.from_batches(held)
                yield row(table.slice(0, size))
                held, rows = table.slice(size).to_batches(), rows - size
        if rows:
            yield row(pa.Table.from_batches(held))
    return run


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row[f"{side}_vectors"], row[f"{side}_kind"]).reshape(-1, row[f"{side}_width"]).astype(float)
    return np.frombuffer(row[f"{side}_ids"], np.int64), vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond 2^53 they are summed as integers."""
    width = min(vectors.shape[1], len(query))
    vectors, query = vectors[:, :width], query[:width]
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * width < 2**53:
        return (vectors @ query).astype(np.int64)
    return (vectors.astype(np.int64) * query.astype(np.int64)).sum(axis=1)


def _first_scores(k: int, longest: dict):
    """Each query's k-th best score among the longest vectors, or minus infinity if they are fewer.

    ``q_shortest`` is the least length at which a vector can still reach the score of any query of the block.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            reach, shortest = [], []
            others, vectors, _ = _unpacked(longest, "b")
            for row in part.to_pylist():
                ids, queries, lengths = _unpacked(row, "q")
                least = np.full(len(ids), -np.inf)
                for i, query in enumerate(queries):
                    scores = _products(vectors, query)[others != ids[i]]
                    if len(scores) >= k:
                        least[i] = np.partition(scores, -k)[-k]
                reach.append(least.tobytes())
                open_to_all = (least <= 0) | (lengths == 0)
                shortest.append(0.0 if open_to_all.any() else float((least / lengths).min() * (1 - _SLACK)))
            yield part.append_column("q_reach", pa.array(reach, pa.binary())).append_column(
                "q_shortest", pa.array(shortest, pa.float64()))
    return run


def _candidates(vectors, lengths, directions, query, length, reach, longest) -> np.ndarray:
    """Places in a bucket that can still score ``reach`` with a query."""
    if reach <= 0 or not length or not longest:
        return np.arange(len(vectors))
    cosine = reach / (length * longest) * (1 - _SLACK)
    if cosine > 1:
        return np.arange(0)
    if cosine < STEEP:  # by falling length, so the long ones are a prefix
        return np.arange(np.searchsorted(-lengths, -reach / length * (1 - _SLACK), side="right"))
    f = int(np.abs(query).argmax())
    if f >= directions.shape[1]:
        return np.arange(len(vectors))
    own, wide = np.arccos(np.clip(query[f] / length, -1, 1)), np.arccos(cosine)
    low, high = np.cos(min(np.pi, own + wide)), np.cos(max(0.0, own - wide))
    return np.flatnonzero((directions[:, f] >= low - 1e-7) & (directions[:, f] <= high + 1e-7))


def _level(length: Column) -> Column:
    """Lengths in steps of a factor of 2^(1/8), as whole numbers; zero comes below all others."""
    return F.when(length > 0, F.floor(F.log2(length) * 8)).otherwise(-100_000).cast("int")


def _searched(k: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                row = part.slice(i, 1).to_pylist()[0]
                ids, queries, lengths = _unpacked(row, "q")
                others, vectors, sizes = _unpacked(row, "b")
                directions = vectors / np.maximum(sizes, 1e-300)[:, None]
                found = [np.zeros((3, 0), np.int64)]
                for q, reach in enumerate(np.frombuffer(row["q_reach"])):
                    at = _candidates(vectors, sizes, directions, queries[q], lengths[q], reach, row["b_longest"])
                    at = at[others[at] != ids[q]]
                    scores = _products(vectors[at], queries[q])
                    good = scores >= reach
                    at, scores = others[at[good]], scores[good]
                    best = np.lexsort((at, -scores))[:k]
                    found.append(np.stack([np.full(len(best), ids[q]), at[best], scores[best]]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                                 ["query_id", "id", "score"])
    return run


def top_products(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """For every row for which ``queries`` holds, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; shorter vectors count as padded with zeros.
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id, and a query with fewer
    than ``k`` other rows gets them all.  Rows without an id or with an unusable vector take no part.
    """
    good = stored(vectors.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))), "vectors")

    def blocks(rows: DataFrame, size: int, side: str) -> DataFrame:
        by_length = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
        made = by_length.mapInArrow(_packed(size), _PACKED)
        return stored(made.toDF(*[f"{side}_{c}" for c in made.columns]), "buckets")

    buckets, asked = blocks(good, BUCKET, "b"), blocks(good.where(queries), BLOCK, "q")
    buckets = buckets.withColumn("level", _level(F.col("b_longest")))
    # Levels are few: each holds lengths within a tenth.  Of the buckets themselves only the longest reaches the driver.
    name = F.md5("b_ids")
    levels = buckets.groupBy("level").agg(
        F.count(F.lit(1)).alias("buckets"), F.max(F.struct(F.col("b_longest").alias("length"), name.alias("name"))).alias("top")).collect()
    top = max((l.top for l in levels), default=None)
    longest = buckets.where((F.col("b_longest") == top.length) & (name == top.name)).limit(1).collect() if top else []
    together = max(TOGETHER, sum(l.buckets for l in levels) / MOST_COPIES)
    levels = [(l.level, math.ceil(l.buckets / together)) for l in levels]
    asked = asked.mapInArrow(_first_scores(k, longest[0].asDict() if longest else {}), ", ".join(
        f"q_{c}" for c in _PACKED.split(", ")) + ", q_reach binary, q_shortest double")
    # A block of queries is copied for every group of buckets on the levels that can hold one of its results.
    known = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(groups).alias("groups")) for level, groups in levels]).cast(
        "array<struct<level:int,groups:int>>")
    reached = F.filter(known, lambda l: l["level"] >= F.col("least"))
    dealt = asked.withColumn("least", _level(F.col("q_shortest"))).withColumn("to", F.explode(F.flatten(F.transform(
        reached, lambda l: F.transform(F.sequence(F.lit(0), l["groups"] - 1), lambda g: F.struct(
            l["level"].alias("level"), g.alias("group"))))))).select("*", "to.*").drop("least", "to", "q_shortest")
    grouped = buckets.join(F.broadcast(asked.sparkSession.createDataFrame(levels, "level int, groups int")), "level").withColumn(
        "group", F.pmod(F.xxhash64("b_ids"), "groups").cast("int")).drop("groups")
    # Spark takes the copied blocks for as small as the blocks before copying and would broadcast them.
    met = dealt.join(grouped.hint("merge"), ["level", "group"])
    found = met.drop("level", "group").mapInArrow(_searched(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners by integer inner product for every 20th embedding."""
    whole = F.when(usable(F.col("embedding")), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    vectors = embeddings(spark, tables_dir).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_products(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
