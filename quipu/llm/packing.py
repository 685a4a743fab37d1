"""Packing token pieces into sequences of fixed length, as a cutting-stock problem.

Only the histogram of piece lengths reaches the driver.  A linear program over patterns (how many pieces of each length
class share a sequence) is solved by column generation: a knapsack over the dual prices finds the next useful pattern.
Whole multiples of the patterns, and a plain packing of the few pieces left over, are then assigned to the pieces by
their rank within their length class.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.ranking import running_totals
from quipu.llm.store import documents, stored
from quipu.llm.tokens import token_pieces

LENGTH = 2048
CLASSES = 256  # length classes; a sequence's padding is below LENGTH / CLASSES for each piece in it


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The dearest multiset of classes 1..n (``prices[c - 1]`` each) whose sum is at most n, by dynamic programming."""
    n = len(prices)
    worth, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for size in range(1, n + 1):
        options = worth[size - 1::-1][:size] + prices[:size]
        pick = int(options.argmax())
        worth[size], last[size] = (options[pick], pick + 1) if options[pick] > worth[size - 1] else (worth[size - 1], 0)
    pattern, size = np.zeros(n), n
    while size > 0:
        if last[size]:
            pattern[last[size] - 1] += 1
        size -= max(1, last[size])
    return worth[n], pattern


def solve_patterns(counts: np.ndarray, tolerance: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, in fractions, to cover ``counts`` pieces of classes 1..n.

    A simplex basis holds one pattern for each class present.  It ends when the number of sequences is proven to be
    within ``tolerance`` of the least possible.
    """
    n = len(counts)
    present = np.flatnonzero(counts)
    basis = np.zeros((len(present), n))
    basis[np.arange(len(present)), present] = n // (present + 1)
    inverse = np.diag(1.0 / (n // (present + 1)))
    used = inverse @ counts[present]
    while len(present):
        prices = np.zeros(n)
        prices[present] = inverse.sum(axis=0)
        worth, pattern = _best_pattern(np.maximum(prices, 0))
        if worth <= 1 + tolerance:
            break
        enters = inverse @ pattern[present]
        ratios = np.where(enters > 1e-9, used / np.maximum(enters, 1e-9), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        used = np.maximum(used - step * enters, 0)
        used[leaves] = step
        row = inverse[leaves] / enters[leaves]
        inverse = inverse - np.outer(enters, row)
        inverse[leaves] = row
        basis[leaves] = pattern
    return basis, used


def _whole_patterns(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole multiplicities that use every piece exactly once."""
    left, plan = counts.astype(np.int64).copy(), []
    for pattern, times in zip(*solve_patterns(counts)):
        if times >= 1:
            pattern = pattern.astype(np.int64)
            plan.append((pattern, int(times + 1e-6)))
            left -= pattern * plan[-1][1]
    while left.any():  # largest pieces first, each time filling a sequence as far as pieces allow
        pattern, room = np.zeros_like(left), len(left)
        for c in range(len(left), 0, -1):
            take = min(left[c - 1], room // c)
            pattern[c - 1] += take
            room -= take * c
        times = max(1, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def packed(pieces: DataFrame, length: int = LENGTH, classes: int = CLASSES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place of the first id in its sequence) to rows with a ``length``.

    Lengths are between 1 and ``length``; every row lies whole in one sequence and a sequence has no gaps.  All other
    columns are carried along.  Repeated rows are packed one by one; an empty table gives an empty result.
    """
    unit = length // classes
    kept = stored(pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int")).withColumn(
        "_piece", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(classes)
    for row in kept.groupBy("_class").count().collect():
        counts[row["_class"] - 1] = row["count"]

    slots, ranks, sequence = [], np.zeros(classes, np.int64), 0
    for pattern, times in _whole_patterns(counts):
        for c in np.flatnonzero(pattern):
            end = ranks[c] + pattern[c] * times
            slots.append((int(c) + 1, int(ranks[c]), int(end), sequence, times))
            ranks[c] = end
        sequence += times
    # At most a few rows for each length class and pattern, whatever the number of pieces.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(
        slots, "_slot int, _from long, _to long, _sequence long, _times long"))
    narrow = kept.select("_piece", "_class", "length", F.lit(1).alias("_one"))
    placed = running_totals(narrow, ["_class"], ["_piece"], {"_rank": "_one"}).join(
        slots, (F.col("_class") == F.col("_slot")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    placed = placed.select("_piece", "length", (
        F.col("_sequence") + (F.col("_rank") - F.col("_from")) % F.col("_times")).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_piece").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = placed.select(F.col("_piece").alias("_placed"), "sequence_id",
                           F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return kept.join(placed, F.col("_piece") == F.col("_placed")).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH) -> DataFrame:
    """Token sequences of ``docs``: one row for each piece with its ids, sequence and offset."""
    return packed(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], length), length)


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum in place of each piece's ids."""
    pieces = token_pieces(documents(spark, tables_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"], LENGTH)
    return packed(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
