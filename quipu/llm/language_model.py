"""Probability of texts under a hashed maximum-entropy model of words.

The next word is predicted in two steps: a softmax over classes of words, from hashed features of the words before it
(runs of words, and words with a gap), and a softmax over the words of the class by how frequent they are.  Frequent
words that keep similar company share a class; all rarer words, and words never seen, are a class of their own.

Texts are read twice, to count words and to turn them into word numbers.  Everything after that works on these numbers.
The weights are learnt on all training texts: in every round each task takes gradient steps over its texts, and the
weights that come out are averaged by how often each feature was met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.shingles import batches, mixed, word_hashes
from quipu.llm.store import documents, stored
from quipu.llm.windows import remainder

FREQUENT = 32_768  # words with a number of their own, most frequent first; the rest is looked up by joins
RARE, END, START, FIRST = 0, 1, 2, 3  # numbers of other words, a text's end, what lies before it, the first word
CLASSES = 32  # the first is that of rare words
ANCHORS = 64  # most frequent words, whose neighbourhood describes a word
BACK = ((1,), (2,), (1, 2), (3,))  # which of the words before the predicted one make up each feature
BITS = 16  # weights are kept for 2^16 hashed features
ROUNDS = 2  # each over texts of its own, so that every training text is learnt from once
STEP, RATE = 16_384, 0.3  # words of a gradient step, and how far the first of them moves a weight
SIDE_BY_SIDE = 200  # runs that are worth adding up together
SMOOTH = 0.1  # occurrences that every word has beforehand, one more for all words never seen
_END_WORD = np.uint64(0x5851F42D4C957F2D)  # stands for a text's end among the hashes of words


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by the end, and the bounds of the texts."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], _END_WORD), bounds + np.arange(len(bounds))


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for _, texts in batches(part.column("text").cast(pa.binary()).to_pylist(), 1 << 24):
            words, counts = np.unique(_tokens(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _numbered(words: np.ndarray):
    """Texts as numbers of the frequent ``words`` (hashes, most frequent first), and the hashes of their rare words."""
    order = np.argsort(words)
    known, names = words[order], (order + FIRST).astype(np.uint16)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches(part.column("text").cast(pa.binary()).to_pylist()):
                tokens, bounds = _tokens(texts)
                numbers = np.full(len(tokens), RARE, np.uint16)
                if len(known):
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    numbers = np.where(known[at] == tokens, names[at], numbers)
                numbers[bounds[1:] - 1] = END
                rare = np.flatnonzero(numbers == RARE)
                edges = np.searchsorted(rare, bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).slice(first, len(texts)) for c in ("row", "id", "held_out")),
                     pa.array([numbers[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(tokens[rare].view(np.int64)))],
                    ["row", "id", "held_out", "numbers", "rare"])
    return run


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts of a batch, one after the other, and the bounds of the texts."""
    texts = [t.as_py() for t in column]
    return np.frombuffer(b"".join(texts), np.uint16), np.cumsum([0] + [len(t) // 2 for t in texts])


def _neighbours(size: int):
    """How often every word stands right beside each of the most frequent ones."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * ANCHORS, np.int64)
        for part in parts:
            numbers, _ = _numbers(part.column("numbers"))
            for word, near in ((numbers[1:], numbers[:-1]), (numbers[:-1], numbers[1:])):
                at = np.flatnonzero((near >= FIRST) & (near < FIRST + ANCHORS) & (word != RARE))
                np.add.at(table, word[at].astype(np.int64) * ANCHORS + near[at] - FIRST, 1)
        met = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(table[met])], ["at", "n"])
    return run


def _classes(near: np.ndarray, counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """A class from 1 on for every word, by k-means over what stands beside it; frequent words count for more."""
    shares = np.sqrt(near / np.maximum(near.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    weights = np.sqrt(counts)
    centres = shares[np.random.default_rng(seed).choice(len(shares), min(CLASSES - 1, len(shares)), False,
                                                        weights / weights.sum())]
    for _ in range(15):
        found = (shares @ centres.T * 2 - (centres * centres).sum(axis=1)).argmax(axis=1)
        for c in np.unique(found):
            centres[c] = np.average(shares[found == c], axis=0, weights=weights[found == c])
    return found + 1


def _sums(values: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the ``values`` at runs of ``rows``, each from its ``first`` to the next one's.

    Most runs are short and are added up side by side; the few long ones hold many rows and are summed one by one.
    """
    ends = np.append(first[1:], len(rows))
    sums = np.take(values, rows[first], axis=0)
    open_runs, done = np.flatnonzero(ends - first > 1), 1
    while len(open_runs) > SIDE_BY_SIDE:
        sums[open_runs] += np.take(values, rows[first[open_runs] + done], axis=0)
        done += 1
        open_runs = open_runs[(ends - first)[open_runs] > done]
    for run in open_runs:
        own = np.take(values, rows[first[run] + done:ends[run]], axis=0)
        sums[run] += np.ones(len(own), own.dtype) @ own
    return sums


class WordModel:
    """What tasks need to know of the frequent words, and the weights of the hashed features."""

    def __init__(self, classes: np.ndarray, inside: np.ndarray, base: np.ndarray, bias: np.ndarray):
        self.classes, self.inside, self.base = classes, inside, base  # by word number: class, natural and decimal logs
        self.bias = bias.astype(np.float32)
        self.weights = np.zeros((1 << BITS, len(bias)), np.float32)

    @staticmethod
    def features(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The rows of weights that speak for each word, one for each feature."""
        longest = max(map(max, BACK))
        at = np.arange(len(numbers)) + longest * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        padded = np.full(len(numbers) + longest * (len(bounds) - 1), START, np.uint16)
        padded[at] = numbers
        rows = np.empty((len(BACK), len(numbers)), np.uint16)
        for i in range(0, len(numbers), STEP):  # keys are four times as wide as numbers, so few are held at a time
            own = at[i:i + STEP]
            for k, back in enumerate(BACK):
                key = np.full(len(own), k + 1, np.uint64)
                for b in back:
                    key = key * np.uint64(65_599) + padded[own - b]
                rows[k, i:i + STEP] = mixed(key) >> np.uint64(64 - BITS)
        return rows

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """What the features say for every class of each word; the likeliest class has 0."""
        scores = np.take(self.weights, rows[0], axis=0)
        for own in rows[1:]:
            scores += np.take(self.weights, own, axis=0)
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores

    def log_classes(self, rows: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of every class for each word."""
        scores = self.scores(rows)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores

    def learn(self, rows: np.ndarray, classes: np.ndarray, squares: np.ndarray) -> None:
        """One gradient step; ``squares`` holds the past ones, which shorten it."""
        error = self.scores(rows)
        np.exp(error, out=error)
        error *= -1 / (error @ np.ones((error.shape[1], 1), error.dtype))
        error[np.arange(len(classes)), classes] += 1
        order = np.argsort(rows.ravel(), kind="stable")
        features = rows.ravel()[order]
        first = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
        used, change = features[first], _sums(error, order % len(classes), first)
        past = np.take(squares, used, axis=0)
        past += change * change
        squares[used] = past
        past += 1
        change *= RATE
        change /= np.sqrt(past, out=past)
        self.weights[used] += change


def _learnt(model: WordModel):
    """Gradient steps over a task's texts; every feature met comes back with its weights, times how often it was met."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.zeros_like(model.weights)
        met = np.zeros(len(model.weights), np.int64)
        for part in parts:
            numbers, bounds = _numbers(part.column("numbers"))
            rows = model.features(numbers, bounds)
            met += np.bincount(rows.ravel(), minlength=len(met))
            for i in range(0, len(numbers), STEP):
                model.learn(rows[:, i:i + STEP], model.classes[numbers[i:i + STEP]], squares)
        used = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(met[used]),
             *(pa.array(c.astype(np.float32)) for c in (model.weights[used] * met[used, None]).T)],
            ["feature", "met", *(f"w{c}" for c in range(len(model.bias)))])
    return run


def _scored(model: WordModel, rare_known: bool):
    """Sums of each text over what its frequent words and all its classes say."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            numbers, bounds = _numbers(part.column("numbers"))
            score = model.inside[numbers]
            rows = model.features(numbers, bounds)
            for i in range(0, len(numbers), STEP):
                own = model.classes[numbers[i:i + STEP]]
                score[i:i + STEP] += model.log_classes(rows[:, i:i + STEP])[np.arange(len(own)), own]
            total = lambda values: pa.array(np.add.reduceat(values, bounds[:-1]))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row", "id", "held_out")), pa.array(np.diff(bounds)),
                 total((numbers != RARE).astype(np.int64) * rare_known), total(model.base[numbers]),
                 total(score / math.log(10))], ["row", "id", "held_out", "n_tokens", "known", "base", "score"])
    return run


def _trained(texts: DataFrame, counts: np.ndarray, total: int, kinds: int) -> WordModel:
    """The model of ``texts`` (``numbers``), whose frequent words occur ``counts`` times, by number.

    ``total`` and ``kinds`` are all training tokens and how many different ones there are.
    """
    size, smooth = len(counts), math.log10(total + SMOOTH * (kinds + 1))
    base = np.log10(counts + SMOOTH) - smooth
    base[RARE] = 0
    classes = np.zeros(size, np.int64)
    if not total:  # nothing is known, so every word is the one word never seen
        return WordModel(classes, np.zeros(size), np.zeros(size), np.zeros(1))
    near = np.zeros(size * ANCHORS, np.int64)
    found = texts.select("numbers").mapInArrow(_neighbours(size), "at int, n long").groupBy("at").agg(
        F.sum("n").alias("n")).toArrow()
    near[found.column("at").to_numpy()] = found.column("n").to_numpy()
    used = np.flatnonzero(counts)
    classes[used] = _classes(near.reshape(size, ANCHORS)[used], counts[used])
    sums = np.bincount(classes, counts, CLASSES)
    sums[0] = total - counts.sum()
    inside = np.log(np.maximum(counts, 1) / np.maximum(sums[classes], 1))
    inside[RARE] = 0
    model = WordModel(classes, inside, base, np.log(np.maximum(sums, SMOOTH) / total))
    columns = [f"w{c}" for c in range(CLASSES)]
    for turn in range(ROUNDS):
        own = texts.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("numbers")
        new = own.mapInArrow(_learnt(model), "feature int, met long, " + ", ".join(f"{c} float" for c in columns)).groupBy(
            "feature").agg(*[(F.sum(c) / F.sum("met")).cast("float").alias(c) for c in columns]).toArrow()
        model.weights[new.column("feature").to_numpy()] = np.stack([new.column(c).to_numpy() for c in columns], axis=1)
    return model


def text_probabilities(docs: DataFrame, parts: int = 10, held_out: int = 0, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Score every text, learning from those outside the held-out part.

    Tokens are words, with A-Z lower-cased, and one end for each text.  Returns the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that training texts hold too), ``train_tokens`` (all tokens of those), ``base_score`` (decimal
    log probability by smoothed word frequency alone) and ``score`` (by the model).  Null and empty texts are just their
    end.  Repeated rows are texts of their own; rows without an id are scored but not learnt from.  Without training
    texts every score is 0, and an empty table gives an empty result.
    """
    out = remainder(id_column, parts) == held_out
    rows = docs.select(F.col(id_column).alias("id"), out.alias("held_out"), F.col(text_column).alias("text"))
    counts = stored(rows.where("not held_out").select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    end = int(_END_WORD.astype(np.int64))
    total, kinds, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                    F.coalesce(F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    frequent = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = (frequent.column(c).to_numpy() for c in ("word", "n"))
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _numbered(words.view(np.uint64)),
        f"row long, id {id_type}, held_out boolean, numbers binary, rare array<long>"), "numbered")
    model = _trained(texts.where("not held_out"), np.concatenate(([0, ends, 0], n)), total, kinds)

    scored = texts.select("row", "id", "held_out", "numbers").mapInArrow(
        _scored(model, total > 0),
        f"row long, id {id_type}, held_out boolean, n_tokens long, known long, base double, score double")
    # A rare word is no more frequent than the frequent ones, so no key of this join holds a large part of the rows.
    left = total - int(n.sum()) - ends + SMOOTH * (kinds - len(n) - (ends > 0) + 1)
    occurs = F.coalesce("n", F.lit(0)) + SMOOTH
    rare = texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(occurs / (total + SMOOTH * (kinds + 1)))).alias("rare_base"),
        F.sum(F.log10(occurs / left)).alias("rare_score"))
    return scored.join(rare, "row", "left").na.fill(0, ["rare_known", "rare_base", "rare_score"]).select(
        F.col("id").alias(id_column), F.coalesce("held_out", F.lit(False)).alias("held_out"), "n_tokens",
        (F.col("known") + F.col("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base")).alias("base_score"), (F.col("score") + F.col("rare_score")).alias("score"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document."""
    return text_probabilities(documents(spark, tables_dir))
