"""Passages that repeat across documents, also inside otherwise different paragraphs.

Whole paragraphs would miss a passage pasted into the middle of another text, so texts are cut into short stretches at
points that the words around them decide; a passage is then cut alike wherever it stands.  MinHash bands bring together
the stretches that may be alike, the full sets of five-word shingles confirm them, and components of alike stretches are
the groups of which one copy stays.

A changed word spoils the stretch around it.  Where two stretches of a document also stand one after the other in the
document that holds them first, the words between them are compared in both, and the passage goes on if few differ.
Before its first stretch and after its last it goes on as long as the words are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.shingles import batches, mixed, shingle_hashes, word_hashes
from quipu.llm.similar_sets import similar_groups
from quipu.llm.store import documents, small_side, stored

REACH = 5  # a cut stands before a word whose hash is the least among so many words on either side
BANDS, ROWS = 4, 2  # stretches with a similarity of 0.8 share no band with a chance of 0.017
KEPT = ~np.uint64(0xFFFFFF)  # bits of a bucket's key
SHINGLE, PERCENT = 5, 80
MOST_BETWEEN = 60  # words between two stretches of a passage, at most
BEYOND = 24  # words looked at before and after a passage; the stretches at its ends are seldom longer
LEAST_WORDS = 25  # words that make a passage


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word hashes of all texts, the first word of every stretch, and the text of every stretch."""
    words, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    rank = mixed(words + np.uint64(1))
    cut = np.ones(len(words), bool)
    for k in range(1, min(REACH + 1, len(words))):
        same = owner[k:] == owner[:-k]
        cut[k:] &= ~same | (rank[k:] < rank[:-k])
        cut[:-k] &= ~same | (rank[:-k] <= rank[k:])
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return words, starts, owner[starts]


def _stretched(column: pa.Array) -> Iterator[tuple]:
    """For runs of texts: the first of them, words, stretches and owners, shingles with their bounds, and what each
    stretch holds as one number."""
    for first, texts in batches(column.cast(pa.binary()).to_pylist()):
        words, starts, owner = stretches(texts)
        if len(starts):
            shingles, at = shingle_hashes(words, np.append(starts, len(words)), SHINGLE)
            sums = np.add.reduceat(mixed(words) * np.uint64(3), starts) + mixed(np.add.reduceat(shingles, at[:-1]))
            yield first, words, starts, owner, shingles, at, mixed(sums).view(np.int64)


def _found(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for first, words, starts, owner, _, _, items in _stretched(part.column("text")):
            begins = np.searchsorted(owner, owner)  # first stretch of the same text
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(first + owner)), pa.array(starts - starts[begins]),
                 pa.array(np.diff(np.append(starts, len(words)))), pa.array(np.append(owner[1:] != owner[:-1], True)),
                 pa.array(items)], ["id", "start_word", "n_words", "is_last", "item"])


def _bucketed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket keys of every stretch, one for each band.

    Keys are most of what is shuffled, so their last three bytes are zeros, which compress to nothing.  Buckets that fall
    together only bring a few more stretches to be compared.
    """
    turns = np.random.default_rng(21).integers(1, 2**62, (BANDS, ROWS), dtype=np.uint64)
    for part in parts:
        for _, _, _, _, shingles, at, items in _stretched(part.column("text")):
            for band in turns:
                keys = mixed(sum(np.minimum.reduceat(mixed(shingles ^ t), at[:-1]) * t for t in band))
                keys &= KEPT
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(items)], ["key", "item"])


def _sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch's number and its sorted distinct shingles."""
    for part in parts:
        for _, _, _, _, shingles, at, items in _stretched(part.column("text")):
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(sets, pa.binary())], ["item", "shingles"])


def _words_at(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted ``spans`` (start and number of words) of each text, as one character for each word."""
    for part in parts:
        rows = []
        for doc, text, spans in zip(*(part.column(c) for c in ("id", "text", "spans"))):
            words, _ = word_hashes([(text.as_py() or "").encode()])
            letters = (words % np.uint64(0xFFFFF) + np.uint64(0x10000)).astype("<u4")
            rows += [(doc.as_py(), s["at"], s["n"], letters[s["at"]:s["at"] + s["n"]].tobytes().decode("utf-32-le"))
                     for s in spans.as_py()]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                         ["id", "at", "n", "words"])


# How many characters two texts of words have in common from their start.
_COMMON = """aggregate(sequence(1, greatest(1, least(length(words), length(first_words)))), 0, (n, i) ->
    if(n = i - 1 and substring(words, i, 1) = substring(first_words, i, 1), i, n))"""


def _continued(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Where repeated stretches go on: between two of them if few words differ from those in the first document, and
    beyond the first and last as far as the words are the same."""
    own = Window.partitionBy("id").orderBy("start_word")
    end, first_end = F.col("start_word") + F.col("n_words"), F.col("first_start") + F.col("first_words")
    seeds = places.where("removed").withColumns({
        "end": end, "first_end": first_end, "at": F.lag(end).over(own), "first_at": F.lag(first_end).over(own),
        "next": F.lead("start_word").over(own), "same": F.lag("first_doc").over(own) == F.col("first_doc"),
        "beside": F.lag("n_words").over(own) + F.col("n_words")})
    between = seeds.where("same").selectExpr("id", "first_doc", "'between' as kind", "at", "start_word - at as n", "first_at",
                                             "first_start - first_at as first_n", "beside").where(
        f"n between 1 and {MOST_BETWEEN} and first_n between 1 and {MOST_BETWEEN}")
    reach = f"least(start_word, first_start, {BEYOND})"
    before = seeds.where("start_word > 0 and first_start > 0 and not at <=> start_word").selectExpr(
        "id", "first_doc", "'before'", f"start_word - {reach}", reach, f"first_start - {reach}", reach, "0")
    after = seeds.where("not is_last and not next <=> end").selectExpr(
        "id", "first_doc", "'after'", "end", f"{BEYOND}", "first_end", f"{BEYOND}", "0")
    wanted = stored(between.unionAll(before).unionAll(after), "surroundings")
    spans = wanted.select("id", "at", "n").unionAll(wanted.select("first_doc", "first_at", "first_n")).distinct().groupBy(
        "id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    words = stored(texts.join(small_side(spans.select("id")), "id", "left_semi").join(spans, "id").mapInArrow(
        _words_at, "id long, at long, n long, words string"), "words")
    there = words.toDF("first_doc", "first_at", "first_n", "first_words")
    met = wanted.join(words, ["id", "at", "n"]).join(there, ["first_doc", "first_at", "first_n"])
    near = met.where("kind = 'between'").where(
        100 * F.levenshtein("words", "first_words") <= (100 - PERCENT) * (F.col("n") + F.col("beside")))
    beyond = met.where("kind != 'between'").withColumns({
        c: F.when(F.col("kind") == "before", F.reverse(c)).otherwise(F.col(c)) for c in ("words", "first_words")}).withColumn(
        "common", F.expr(_COMMON)).where("common > 0")
    return near.selectExpr("id", "at", "n", "first_doc", "true").unionAll(
        near.selectExpr("first_doc", "first_at", "first_n", "first_doc", "false")).unionAll(beyond.selectExpr(
            "id", "if(kind = 'before', at + n - common, at)", "common", "first_doc", "true")).distinct()


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Every place at which a document holds a passage that another document holds too.

    Returns the id, ``start_word`` and ``n_words`` of the passage, ``first_doc`` (smallest id with a part of it) and
    ``removed`` (false where this document is the first to hold the text, which stays there).  Repeated text of at least
    ``least_words`` words counts; where one part of it stays and the next goes, each is a row.  Null and empty texts have
    no passages; rows without an id are left out, and rows that share an id are one document.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = stored(texts.mapInArrow(_found, "id long, start_word long, n_words long, is_last boolean, item long"),
                   "stretches")
    # Buckets that hold different stretches; equal ones need no comparison.  The keys are four times the size of all else
    # about a stretch, so they are made twice rather than written.
    keys = texts.select("text").mapInArrow(_bucketed, "key long, item long")
    unlike = stored(keys.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high"))
                    .where("low < high").select("key"), "buckets")
    near = stored(keys.join(unlike, "key", "left_semi").distinct(), "candidates")
    wanted = small_side(near.select("item").distinct())
    holders = small_side(found.join(wanted, "item", "left_semi").groupBy("item").agg(F.min("id").alias("id"))
                         .select("id").distinct())
    groups = similar_groups(near, lambda items: texts.join(holders, "id", "left_semi").mapInArrow(
        _sets, "item long, shingles binary").join(small_side(items), "item", "left_semi").groupBy("item").agg(
        F.first("shingles").alias("shingles")), PERCENT)
    named = found.join(groups, "item", "left").withColumn(
        "group", F.coalesce("component", "item"))
    shared = named.groupBy("group").agg(F.min(F.struct("id", "start_word", "n_words")).alias("first"),
                                        F.max("id").alias("last_doc")).where("first.id < last_doc")
    held = stored(named.join(shared, "group").select(
        "id", "start_word", "n_words", "is_last", F.col("first.id").alias("first_doc"), (F.col("first.id") < F.col("id")).alias("removed"),
        F.col("first.start_word").alias("first_start"), F.col("first.n_words").alias("first_words")), "places")
    places = held.select("id", "start_word", "n_words", "first_doc", "removed").unionAll(_continued(texts, held))
    own = Window.partitionBy("id").orderBy("start_word", "n_words", "removed", "first_doc")
    end = F.col("start_word") + F.col("n_words")
    opens = F.coalesce(F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start_word"), F.lit(True))
    # Each stretch stays or goes by its own first document, so text that is new beside an older passage stays once.
    turns = opens | (F.lag("removed").over(own) != F.col("removed"))
    run = Window.partitionBy("id", "run")
    return places.withColumns({"opens": opens.cast("int"), "turns": turns.cast("int")}).withColumns({
        "run": F.sum("opens").over(own), "passage": F.sum("turns").over(own)}).withColumn(
        "run_words", F.max(end).over(run) - F.min("start_word").over(run)).where(
        F.col("run_words") >= least_words).groupBy("id", "passage", "removed").agg(
        F.min("start_word").alias("start_word"), F.max(end).alias("end_word"),
        F.min("first_doc").alias("first_doc")).select(
        F.col("id").alias(id_column), "start_word", (F.col("end_word") - F.col("start_word")).alias("n_words"),
        "first_doc", "removed")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(documents(spark, tables_dir))
