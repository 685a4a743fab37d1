"""Near-duplicate documents by circulant MinHash.

A signature needs only two permutations: the first scatters a text's shingles over a circle of positions, the second
ranks the positions, and turning it by one position after another gives every further coordinate.  Runs of coordinates
form the bucket keys; documents that share a bucket are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.shingles import batches, mixed, shingle_sets
from quipu.llm.similar_sets import similar_groups
from quipu.llm.store import documents, small_side, stored

POSITIONS = 1 << 20
BANDS, ROWS = 18, 6  # two texts with a similarity of 0.85 share no bucket with a chance of about 0.0002


class CirculantMinHash:
    """Signatures from one scattering of shingles and one ranking of positions that is turned step by step."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 5):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.scatter = np.uint64(random.integers(1, 2**62) * 2 + 1)
        ranks = random.permutation(POSITIONS).astype(np.uint32)
        # Row p holds the rank of position p under every turn of the circle.
        self.turned = np.lib.stride_tricks.sliding_window_view(
            np.concatenate((ranks, ranks[:bands * rows])), bands * rows)
        self.weights = random.integers(1, 2**62, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        at = (mixed(shingles * self.scatter) % np.uint64(POSITIONS)).astype(np.int64)
        least = self.turned[at[:512]].min(axis=0)
        for i in range(512, len(at), 512):
            np.minimum(least, self.turned[at[i:i + 512]].min(axis=0), out=least)
        return least

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit bucket key for each band."""
        rows = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        return mixed((rows * self.weights).sum(axis=1, dtype=np.uint64)
                     + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def _binary(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _signed(words: int, bands: int, rows: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(bands, rows)
        for part in parts:
            for first, texts in batches(_binary(part.column("text"))):
                sizes, contents, keys = [], [], []
                for own in shingle_sets(texts, words):
                    sizes.append(len(own))
                    # Two sums over the scrambled set tell equal sets apart from others.
                    contents.append(np.array([own.sum(dtype=np.uint64), mixed(own ^ np.uint64(77)).sum(dtype=np.uint64)],
                                             np.uint64).tobytes() if len(own) else None)
                    keys.append(hasher.keys(own) if len(own) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").slice(first, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(contents, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "content", "keys"])
    return run


def _sets(words: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches(_binary(part.column("text"))):
                yield pa.RecordBatch.from_arrays(
                    [part.column("item").slice(first, len(texts)),
                     pa.array([own.tobytes() for own in shingle_sets(texts, words)], pa.binary())],
                    ["item", "shingles"])
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by at least ``percent`` per cent of their union.

    Returns one row for each row of ``docs``: the id, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable by links) and ``kept`` (whether it is that document).  Null and empty texts have no shingles and link
    with nothing.  Rows that share an id are versions of one document and share its component.  A row without an id
    gets its copies' component, if any has an id, and is never kept.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_signed(words, bands, rows),
                                     "id long, n_shingles long, content binary, keys array<long>"), "signatures")
    # Equal sets collapse into their smallest id before any comparison.
    base = signed.withColumn("content", F.coalesce("content", F.col("id").cast("string").cast("binary")))
    sets = stored(base.groupBy("content").agg(F.min("id").alias("item"), F.first("keys").alias("keys")), "distinct")
    groups = similar_groups(
        sets.where("item is not null").select(F.explode("keys").alias("key"), "item"),
        lambda items: texts.join(small_side(items.withColumnRenamed("item", "id")), "id", "left_semi").where(
            "text is not null").withColumnRenamed("id", "item").mapInArrow(_sets(words), "item long, shingles binary")
        .where("length(shingles) > 0"), percent)
    named = sets.select("content", "item").join(groups, "item", "left").select(
        F.col("content").alias("same"), F.coalesce("component", "item").alias("component_id"))
    return base.join(named, F.col("content") == F.col("same"), "left").select(
        F.col("id").alias(id_column), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: sets of three-word shingles that overlap by 85 per cent or more."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)
