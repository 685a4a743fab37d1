"""The language of texts by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the strongest answer of each filter in a window goes to a
softmax over the languages, and a text's windows are averaged.  Weights are trained in NumPy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.store import documents
from quipu.llm.windows import Adam, remainder, sampled, text_batches, windows

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 16
TRAINING_TEXTS = 4000  # labelled texts to learn from, at most
TRAINING_WINDOWS = 4  # windows of each of them
UNKNOWN = "und"


class ByteNetwork:
    def __init__(self, classes: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.filters = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)
        for f in self.filters:
            f[:, 0] = 0  # padding says nothing

    def _pooled(self, rows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        best, places = [], []
        for f in self.filters:
            n = rows.shape[1] - len(f) + 1
            answers = np.take(f[0], rows[:, :n], axis=0)
            for j in range(1, len(f)):
                answers += np.take(f[j], rows[:, j:j + n], axis=0)
            if where:
                places.append(answers.argmax(axis=1))
            best.append(answers.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of every class for every window."""
        return np.concatenate([self._softmax(self._pooled(rows[i:i + 128])[0]) for i in range(0, len(rows), 128)])

    def train(self, rows: np.ndarray, classes: np.ndarray, epochs: int = 6, batch: int = 64, seed: int = 4) -> None:
        random = np.random.default_rng(seed)
        steps = Adam([*self.filters, self.weights, self.bias], 0.01)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for i in range(0, len(order), batch):
                x, y = rows[order[i:i + batch]], classes[order[i:i + batch]]
                pooled, places = self._pooled(x, where=True)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.weights.T) * (pooled > 0)
                gradients = []
                for k, (f, place) in enumerate(zip(self.filters, places)):
                    g = np.zeros_like(f)
                    for j in range(len(f)):
                        np.add.at(g[j], (x[np.arange(len(x))[:, None], place + j], np.arange(FILTERS)),
                                  back[:, k * FILTERS:(k + 1) * FILTERS])
                    g[:, 0] = 0
                    gradients.append(g)
                steps.apply([*gradients, pooled.T @ error, error.sum(axis=0)])


def _lowered(column: pa.Array) -> list[bytes]:
    return [(t or "").lower().encode() for t in column.to_pylist()]


def _chosen(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of each labelled text, spread over its length."""
    for part in parts:
        chosen = []
        for text in _lowered(part.column("text")):
            rows, _ = windows([text], WINDOW)
            at = np.unique(np.linspace(0, len(rows) - 1, TRAINING_WINDOWS).astype(int))
            chosen.append(rows[at].tobytes())
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(chosen, pa.binary())], ["lang", "windows"])


def train_languages(texts: DataFrame) -> tuple[ByteNetwork, list[str]]:
    """A network and its languages, learnt from rows of ``text`` and ``lang``, which are few."""
    learnt = texts.mapInArrow(_chosen, "lang string, windows binary").collect()
    languages = sorted({r.lang for r in learnt})
    network = ByteNetwork(len(languages))
    if languages:
        rows = [np.frombuffer(bytes(r.windows), np.uint8).reshape(-1, WINDOW) for r in learnt]
        network.train(np.concatenate(rows), np.repeat([languages.index(r.lang) for r in learnt], [len(r) for r in rows]))
    return network, languages


def _predicted(network: ByteNetwork, languages: list[str]):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            names, scores = [], []
            for _, texts in text_batches(_lowered(part.column("text"))):
                rows, starts = windows(texts, WINDOW)
                sums = np.add.reduceat(network.predict(rows), starts)
                means = sums / sums.sum(axis=1, keepdims=True)
                best = means.argmax(axis=1)
                names += [languages[b] for b in best]
                scores.append(means[np.arange(len(best)), best])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("held_out"), pa.array(names, pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["id", "held_out", "lang_pred", "score"])
    return run


def languages_of(docs: DataFrame, parts: int = 4, held_out: int = 2, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """Predict the language of every text, learning from those outside the held-out part.

    Returns the id, ``held_out``, ``lang_pred`` and ``score``, the mean probability of that language.  Null texts and
    texts without a letter get ``und`` with score 0, as do all texts when none has a label.  Rows without an id are
    predicted but not learnt from.
    """
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    out = F.coalesce(remainder(id_column, parts) == held_out, F.lit(False))
    known = docs.where(has_letter & (remainder(id_column, parts) != held_out) & F.col(label_column).isNotNull())
    chosen = sampled(known.select(F.col(id_column).alias("_id")), TRAINING_TEXTS, seed=7)
    network, languages = train_languages(known.join(F.broadcast(chosen), F.col(id_column) == F.col("_id")).select(
        F.col(text_column).alias("text"), F.col(label_column).alias("lang")))
    rows = docs.select(F.col(id_column).alias("id"), out.alias("held_out"), F.col(text_column).alias("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    id_type = docs.schema[id_column].dataType.simpleString()
    found = rows.where(lettered).mapInArrow(_predicted(network, languages),
                                            f"id {id_type}, held_out boolean, lang_pred string, score double")
    return found.unionAll(rows.where(~lettered).select("id", "held_out", F.lit(UNKNOWN), F.lit(0.0))
                          ).withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return languages_of(documents(spark, tables_dir))
