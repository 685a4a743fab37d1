"""Preparation of a training corpus from raw documents, stage by stage.

Every stage takes all documents that the one before it kept, written as Parquet and read again, and all but the last
return documents with the same columns.  ``run`` applies them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quipu.llm.minhash_dedup import near_duplicates
from quipu.llm.mixing import mixed_documents
from quipu.llm.packing import packed_documents
from quipu.llm.quality import quality_scores
from quipu.llm.secret_scan import redacted
from quipu.llm.store import documents, stored
from quipu.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the table ``labels``, rejects."""
    scores = quality_scores(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where("score < 0.5").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles that overlap by 80 per cent or more."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; ``n_chars`` follows the text."""
    return redacted(docs).selectExpr(*["cast(length(text) as long) as n_chars" if c == "n_chars" else c
                                       for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents, whole and in part, until the sources have their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids: one row for each piece of a document, with its ids."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
