"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is described by its bytes and encoded; gated attention, learnt from
document labels alone, says how much each passage counts; the weighted passages are scored together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.store import documents
from quipu.llm.windows import Adam, remainder, sampled, text_batches, windows
from quipu.sources.tables import read_table

PASSAGE = 512  # bytes
LAGS = range(2, 25)  # distances at which a passage is compared with itself, which shows repeated words
TRAINING_TEXTS = 6000  # labelled documents to learn from, at most
TRAINING_PASSAGES = 48  # passages of each of them, spread over its length
HIDDEN, GATES = 24, 12

# Byte classes: padding, small letters, capitals, digits, bytes of other letters, and each other ASCII character.
_CLASS = np.zeros(256, np.int64)
_CLASS[1:128] = np.arange(5, 132)
_CLASS[ord("a"):ord("z") + 1], _CLASS[ord("A"):ord("Z") + 1], _CLASS[ord("0"):ord("9") + 1] = 1, 2, 3
_CLASS[128:] = 4
_, _CLASS = np.unique(_CLASS, return_inverse=True)
CLASSES = int(_CLASS.max()) + 1
FEATURES = CLASSES + 5


def describe(rows: np.ndarray) -> np.ndarray:
    """Features of every passage: roots of the shares of byte classes, and signs of repetition and word length."""
    parts = []
    for i in range(0, len(rows), 4096):
        x = rows[i:i + 4096]
        n = len(x)
        counts = np.bincount((np.arange(n)[:, None] * CLASSES + _CLASS[x]).ravel(), minlength=n * CLASSES)
        counts = counts.reshape(n, CLASSES).astype(np.float32)
        size = np.maximum(x.shape[1] - counts[:, 0], 1)
        counts[:, 0] = 0
        same = np.stack([((x[:, lag:] == x[:, :-lag]) & (x[:, lag:] > 0)).sum(axis=1) / np.maximum(size - lag, 1)
                         for lag in LAGS], axis=1)
        ordered = np.sort(same, axis=1)
        spaces = ((x == 32) | (x == 10)).sum(axis=1)
        parts.append(np.concatenate([
            np.sqrt(counts / size[:, None]), ordered[:, -1:], ordered[:, -2:-1], same.mean(axis=1, keepdims=True),
            (spaces / size)[:, None], (np.log2(size + 1) / 10)[:, None]], axis=1).astype(np.float32))
    return np.concatenate(parts)


class AttentionNetwork:
    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.encoder, self.encoder_bias = draw(FEATURES, HIDDEN), np.zeros(HIDDEN, np.float32)
        self.signal, self.gate, self.attention = draw(HIDDEN, GATES), draw(HIDDEN, GATES), draw(GATES)
        self.output, self.output_bias = draw(HIDDEN), np.zeros(1, np.float32)
        self.centre, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)

    def _forward(self, features: np.ndarray, starts: np.ndarray) -> tuple:
        counts = np.diff(np.append(starts, len(features)))
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        signal, gate = np.tanh(encoded @ self.signal), 1 / (1 + np.exp(-(encoded @ self.gate)))
        energy = (signal * gate) @ self.attention
        weights = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        weights /= np.repeat(np.add.reduceat(weights, starts), counts)
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.output_bias, -30, 30)))
        return counts, encoded, signal, gate, weights, pooled, score

    def predict(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward((features - self.centre) / self.scale, starts)[-1]

    def train(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, seed: int = 6) -> None:
        every = np.concatenate(bags)
        self.centre, self.scale = every.mean(axis=0), every.std(axis=0) + 0.01
        bags = [(b - self.centre) / self.scale for b in bags]
        random = np.random.default_rng(seed)
        steps = Adam([self.encoder, self.encoder_bias, self.signal, self.gate, self.attention, self.output,
                      self.output_bias], 0.004)
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for i in range(0, len(order), batch):
                own = order[i:i + batch]
                x = np.concatenate([bags[b] for b in own])
                sizes = np.array([len(bags[b]) for b in own])
                starts = np.cumsum(sizes) - sizes
                counts, h, t, g, a, z, y = self._forward(x, starts)
                error = ((y - labels[own]) / len(own)).astype(np.float32)
                spread = np.repeat(error[:, None] * self.output, counts, axis=0)
                d_weight = (h * spread).sum(axis=1)
                d_energy = a * (d_weight - np.repeat(np.add.reduceat(a * d_weight, starts), counts))
                d_signal = d_energy[:, None] * self.attention * g * (1 - t * t)
                d_gate = d_energy[:, None] * self.attention * t * g * (1 - g)
                d_h = (a[:, None] * spread + d_signal @ self.signal.T + d_gate @ self.gate.T) * (1 - h * h)
                steps.apply([x.T @ d_h + 1e-4 * self.encoder, d_h.sum(axis=0), h.T @ d_signal, h.T @ d_gate,
                             (t * g).T @ d_energy, z.T @ error, error.sum(keepdims=True)])


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _described(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        bags = []
        for text in _bytes(part.column("text")):
            rows, _ = windows([text], PASSAGE)
            at = np.unique(np.linspace(0, len(rows) - 1, TRAINING_PASSAGES).astype(int))
            bags.append(describe(rows[at]).tobytes())
        yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(bags, pa.binary())], ["label", "bag"])


def train_quality(texts: DataFrame) -> AttentionNetwork | None:
    """A network learnt from rows of ``text`` and ``label`` (0 or 1), which are few; none without any row."""
    learnt = texts.mapInArrow(_described, "label int, bag binary").collect()
    if not learnt:
        return None
    network = AttentionNetwork()
    network.train([np.frombuffer(bytes(r.bag), np.float32).reshape(-1, FEATURES) for r in learnt],
                  np.array([r.label for r in learnt], np.float32))
    return network


def _scored(network: AttentionNetwork | None):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = np.full(part.num_rows, 0.5)
            if network is not None:
                for first, texts in text_batches(_bytes(part.column("text"))):
                    rows, starts = windows(texts, PASSAGE)
                    scores[first:first + len(texts)] = network.predict(describe(rows), starts)
            yield part.drop_columns(["text"]).append_column("score", pa.array(scores, pa.float64()))
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, parts: int = 3, held_out: int = 1, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Score every text, learning from labelled documents outside the held-out part.

    ``labels`` holds the id and a label of 0 or 1.  Returns the id, ``held_out`` and ``score`` (0 to 1, higher is
    better).  Null texts count as empty and are scored like any other; rows without an id are scored but not learnt
    from.  Without labels every score is 0.5.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & (remainder(id_column, parts) != held_out)).groupBy(
        F.col(id_column).alias("_id")).agg(F.min(label_column).cast("int").alias("label"))
    chosen = F.broadcast(sampled(known, TRAINING_TEXTS, seed=8))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    network = train_quality(texts.join(chosen, F.col("id") == F.col("_id")).select("text", "label"))
    out = F.coalesce(remainder(id_column, parts) == held_out, F.lit(False))
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), out.alias("held_out"), F.col(text_column).alias("text")).mapInArrow(
        _scored(network), f"id {id_type}, held_out boolean, score double").withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it counts as good."""
    return quality_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
