"""Short codes for vectors: product quantisation in whole numbers, searched through a GNAT.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in that part's codebook.  The
entries of a codebook form a geometric near-neighbour access tree: every node has split points that lie far apart, and
each of its children knows how near and how far its entries lie from every split point.  With the distances of a part to
the split points, whole children are left out that can hold nothing as near as what is found already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.store import embeddings, stored
from quipu.llm.vectors import usable

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
MOST = 1 << 26  # larger whole components count as this, so that every distance and sum fits 64 bits
SPLITS, LEAF = 12, 16  # split points of a node, entries up to which a node has no children
SALTS = 64  # tasks that the rows of one label are spread over
_SLACK = 1e-9  # relative, for the rounding of roots: a child on the edge is searched


def squares(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows, as products of floats where these hold every sum exactly."""
    most = int(max(np.abs(one).max(initial=0), np.abs(two).max(initial=0)))
    kind = float if 4 * most * most * one.shape[1] < 2**53 else np.int64
    a, b = one.astype(kind), two.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class NeighbourTree:
    """A GNAT over whole-number points; ``names`` are their places in the codebook, ascending."""

    def __init__(self, points: np.ndarray, names: np.ndarray | None = None):
        names = np.arange(len(points)) if names is None else names
        self.points, self.names, self.children = points, names, []
        if len(points) <= LEAF:
            return
        chosen, least = [0], squares(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and least.max() > 0:
            chosen.append(int(least.argmax()))
            least = np.minimum(least, squares(points, points[chosen[-1:]])[:, 0])
        chosen = np.sort(chosen)
        distances = squares(points, points[chosen])
        owner = distances.argmin(axis=1)
        owner[chosen] = -1
        self.points, self.names = points[chosen], names[chosen]
        for split in range(len(chosen)):
            own = np.flatnonzero(owner == split)
            if len(own):
                reach = np.sqrt(distances[own])
                self.children.append((split, reach.min(axis=0) * (1 - _SLACK), reach.max(axis=0) * (1 + _SLACK),
                                      NeighbourTree(points[own], names[own])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every query the name of its nearest point, the lowest among equally near ones, and the squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        found = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), best, found)
        return found, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        distances = squares(queries[rows], self.points)
        at = distances.argmin(axis=1)
        own, names = distances[np.arange(len(rows)), at], self.names[at]
        better = (own < best[rows]) | ((own == best[rows]) & (names < found[rows]))
        best[rows[better]], found[rows[better]] = own[better], names[better]
        if not self.children:
            return
        far = np.sqrt(distances)
        for home in (True, False):  # the child of the nearest split point first, which leaves little for the others
            for split, low, high, child in self.children:
                within = np.flatnonzero((at == split) == home)
                reach = np.sqrt(best[rows[within]])[:, None] * (1 + _SLACK)
                within = within[((far[within] - reach <= high) & (far[within] + reach >= low)).all(axis=1)]
                if len(within):
                    child._search(queries, rows[within], best, found)


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column of whole numbers, padded with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _summed(trees: list[NeighbourTree], width: int):
    """The sum of each component over the parts assigned to each entry, and how many they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = width // len(trees)
        sums = np.zeros((len(trees), ENTRIES, share), np.int64)
        counts = np.zeros((len(trees), ENTRIES), np.int64)
        for batch in batches:
            rows = _whole(batch.column("whole"), width)
            for p, tree in enumerate(trees):
                part = rows[:, p * share:(p + 1) * share]
                entry, _ = tree.nearest(part)
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums[p, used] += np.add.reduceat(part[order], first, axis=0)
                counts[p] += np.bincount(entry, minlength=ENTRIES)
        part, entry = np.nonzero(counts)
        places = np.tile(np.arange(share), len(part))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, share)), pa.array(np.repeat(entry, share)), pa.array(places),
             pa.array(sums[part, entry].ravel()), pa.array(np.repeat(counts[part, entry], share))],
            ["part", "entry", "place", "total", "n"])
    return run


def _coded(trees: list[NeighbourTree], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = width // len(trees)
        for batch in batches:
            rows = _whole(batch.column("whole"), width)
            found = [tree.nearest(rows[:, p * share:(p + 1) * share]) for p, tree in enumerate(trees)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["id", "label", "code", "error"])
    return run


def trained_codebooks(whole: DataFrame) -> np.ndarray:
    """Codebooks (part, entry, place) for the whole-number vectors ``whole`` of ``id``, after a fixed number of rounds.

    They start from the parts of the first vectors by id.  A round assigns every part to its nearest entry and moves each
    entry to the rounded-down mean of its parts; entries without parts stay.  Only sums per entry reach the driver.
    """
    width = -(-(whole.agg(F.max(F.size("whole"))).first()[0] or 0) // PARTS) * PARTS
    first = [r.whole for r in whole.orderBy("id", "whole").select("whole").limit(ENTRIES).collect()]
    books = np.array([v + [0] * (width - len(v)) for v in first], np.int64).reshape(len(first), PARTS, width // PARTS)
    books = books.transpose(1, 0, 2).copy()
    for _ in range(ROUNDS if len(first) else 0):
        sums = whole.select("whole").mapInArrow(
            _summed([NeighbourTree(b) for b in books], width), "part long, entry long, place long, total long, n long")
        rows = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        part, entry, place, total, n = (rows.column(c).to_numpy() for c in ("part", "entry", "place", "total", "n"))
        books[part, entry, place] = total // n
    return books


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Code every row of ``vectors`` (``id``, ``vector``, ``label``) with four bytes.

    A component x counts as floor(1024 * x).  Returns ``id``, ``code`` (the entries' numbers, two hexadecimal digits
    each), ``error`` (squared distances of the parts from their entries), ``label_error`` (its sum over equal labels,
    null labels together) and ``codebooks_sha256`` (digest of all entries).  Vectors that are null or empty or hold null,
    infinite or undefined components are left out; shorter vectors count as padded with zeros.  Of equally near entries
    the lowest is taken.  Repeated rows are coded alike, and an empty table gives an empty result.
    """
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(
        x.cast("double") * SCALE))).cast("long"))
    good = stored(vectors.where(usable(F.col("vector"))).select("id", "label", whole.alias("whole")), "whole-vectors")
    books = trained_codebooks(good)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    kinds = {c: good.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = stored(good.mapInArrow(_coded([NeighbourTree(b) for b in books], books.shape[0] * books.shape[2]),
                                   f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "codes")
    # A label may hold a large part of all rows: its sum is copied for as many groups of its rows as there are salts.
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("id", "code"), F.lit(SALTS)).cast("int"))
    return salted.join(sums, F.col("label").eqNullSafe(F.col("_label")) & (F.col("salt") == F.col("_salt"))).select(
        "id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return vector_codes(embeddings(spark, tables_dir).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")).withColumnRenamed("id", "vec_id")
