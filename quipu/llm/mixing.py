"""Mixing sources to target weights by capped water-filling, with seeded whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.ranking import running_totals
from quipu.llm.store import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # words of the mix for each word of the corpus
MAX_EPOCHS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the words to take, to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) take ``weights`` in turn and share ``share`` times all words by them.  A
    source is clamped at ``max_epochs`` times its size; what it leaves over goes to the others by weight, again and
    again, until no source is above its limit.  Only the water level travels to the driver.
    """
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_turn") % len(weights) + 1).cast("int"))
    placed = running_totals(sizes.withColumn("_one", F.lit(1)).withColumn("_last", F.col("source").isNull()), [],
                            ["_last", "source"], {"_turn": "_one"})
    limited = stored(placed.select("source", "source_size", turn.alias("_weight"),
                                   (F.col("source_size") * float(max_epochs)).alias("_limit")), "sources")
    level, wanted = None, None
    while True:
        full = F.lit(False) if level is None else F.col("_limit") <= F.lit(level) * F.col("_weight")
        state = limited.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("_limit"))).alias("full"),
                            F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        wanted = share * (state.words or 0)
        if not state.open:  # every source is at its limit
            return limited.select("source", "source_size", F.col("_limit").alias("target"))
        raised = max(level or 0.0, (wanted - (state.full or 0.0)) / state.open)
        if level is not None and raised <= level * (1 + 1e-12):
            return limited.select("source", "source_size",
                                  F.least("_limit", F.lit(level) * F.col("_weight")).alias("target"))
        level = raised


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            max_epochs: float = MAX_EPOCHS, seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
            source_column: str = "source") -> DataFrame:
    """How many words the mix takes from every row of ``docs``, repeats counted.

    Returns the id, ``size`` (words of the text, 0 for null), ``source``, ``source_size``, ``target`` and ``taken``.
    Every document of a source is taken whole as often as its target allows; the rest of the target goes once more
    through the source's documents in a seeded order, and the document in which it ends is taken in part.  A source's
    words so equal its target up to rounding, and reruns agree.  Rows without a source form a source of their own.
    """
    words = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), F.coalesce(
        F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_epochs)
    order = [F.xxhash64(F.lit(seed), "id"), "id", "size"]
    placed = running_totals(words, ["source"], order, {"before": "size"})
    targets = targets.withColumnRenamed("source", "_source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    again = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_column), "size", "source", "source_size", "target",
        (whole * F.col("size") + again).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every repetition, the last one cut after its share of the words.

    Documents are told apart by ``doc_id``; ``n_chars`` follows the text.  Documents of which nothing is taken go.
    """
    taken = mixture(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    times = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    left = F.least(F.col("_size"), F.col("_taken") - F.col("_size") * F.col("_copy")).cast("int")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, left), "")
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(F.col("_id"))).where("_taken > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), times - 1)))
    text = F.when(left < F.col("_size"), part).otherwise(F.col("text"))
    return repeated.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, no source more than twice."""
    return mixture(documents(spark, tables_dir)).drop("source")
