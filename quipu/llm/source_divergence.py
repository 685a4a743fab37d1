"""How differently the sources of a language use its words, for every pair of sources.

Each source has a share for every common term of its language, and two sources differ by the sum of the differences of
their shares.  Most sources lack most terms, so the terms are laid out by term, and every source scatters its own terms
through the lists of the sources that also have them into one accumulator with a place for each peer (Gustavson's row
by row product of sparse matrices).  What a pair gains from terms that one or both of them lack follows from each
source's share of an absent term, so no pair of postings is ever a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm.store import documents, stored

LEAST_DOCS = 30  # documents of a language that a common term occurs in
TOP_TERMS = 50
UNIT, PRIOR = 1_000_000_000, 5  # shares are whole numbers of this part; occurrences that every term has beforehand
GROUPS, TERMS = 64, 16_384  # sources of a block and terms of a range that are compared in one task, about
_HELD = 500_000  # distinct terms that a task counts before it hands them on
# Terms are runs of ASCII letters and of bytes of other characters; A-Z are lower-cased and all else parts them.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalpha() else 32 for b in range(256)).lower()
_SCHEMA = "lang string, source string, term string, n long, docs long"


def _counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source; a null term stands for the source itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [None, *(t.decode(errors="replace") for t in n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                 pa.array([0, *n.values()]), pa.array([0, *map(docs.__getitem__, n)])],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for part in parts:
        texts = part.column("text").cast(pa.binary())
        for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
            words = text.as_py().translate(_TERM_BYTES).split()
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            n.update(words)
            docs.update(set(words))
        if sum(len(n) for n, _ in counts.values()) > _HELD:
            yield from rows()
    yield from rows()


def _share(count: str) -> str:
    """SQL for a share in whole parts of UNIT, from ``count``, the group's ``total`` and the language's ``terms``."""
    return f"1 + ({UNIT} * cast({count} + {PRIOR} as decimal(20, 0))) div (total + {PRIOR} * terms)"


def _compared(table: pa.Table) -> pa.Table:
    """Differences of all sources of one block from those of another, over one range of terms.

    A row is a source's share of a term, or just the source (null term); ``absent`` is its share of a term it lacks.
    The difference over terms that both lack is left out here, as if the range held nothing else.
    """
    block, other = table.column("block")[0].as_py(), table.column("other")[0].as_py()
    names = table.column("source").combine_chunks().dictionary_encode()
    group, sources = names.indices.to_numpy(), names.dictionary.to_pylist()
    absent, home = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
    absent[group], home[group] = table.column("absent").to_numpy(), table.column("home").to_numpy()
    has = table.column("term").is_valid().to_numpy()
    share, group = table.column("share").to_numpy()[has], group[has]
    term = table.column("term").filter(pa.array(has)).combine_chunks().dictionary_encode().indices.to_numpy()

    peers = np.flatnonzero(home == other)
    place = np.full(len(sources), -1)
    place[peers] = np.arange(len(peers))
    listed = np.flatnonzero(place[group] >= 0)
    listed = listed[np.argsort(term[listed], kind="stable")]  # the lists of the term-major index, end to end
    peer, its_share = place[group[listed]], share[listed]
    size = int(term.max(initial=-1)) + 1
    first = np.searchsorted(term[listed], np.arange(size + 1))
    # What each peer differs by where only it has a term depends on the other's share of an absent term alone.
    own_order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[own_order], np.arange(len(sources) + 1))

    def alone(g: int, baselines: np.ndarray) -> np.ndarray:
        """Sum of |share - baseline| - |absent - baseline| over the terms of a source, for many baselines."""
        ordered = np.sort(share[own_order[bounds[g]:bounds[g + 1]]])
        sums = np.concatenate(([0], np.cumsum(ordered)))
        below = np.searchsorted(ordered, baselines)
        spread = baselines * below - sums[below] + sums[-1] - sums[below] - baselines * (len(ordered) - below)
        return spread - len(ordered) * np.abs(absent[g] - baselines)

    of_peers = np.zeros((len(peers), len(sources)), np.int64)
    for i, p in enumerate(peers):
        of_peers[i] = alone(p, absent)
    rows = []
    for g in np.flatnonzero(home == block):
        own = own_order[bounds[g]:bounds[g + 1]]
        lengths = first[term[own] + 1] - first[term[own]]
        at = np.repeat(first[term[own]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        mine, p = np.repeat(share[own], lengths), peer[at]
        both = (np.abs(mine - its_share[at]) - np.abs(mine - absent[peers][p]) - np.abs(absent[g] - its_share[at])
                + np.abs(absent[g] - absent[peers][p]))
        gained = np.zeros(len(peers), np.int64)
        np.add.at(gained, p, both)
        rows.append(gained + alone(g, absent[peers]) + of_peers[:, g])
    mine = np.repeat(np.flatnonzero(home == block), len(peers))
    theirs = np.tile(peers, len(rows))
    keep = mine != theirs
    value = np.concatenate([np.zeros(0, np.int64), *rows])
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * int(keep.sum()), pa.string()),
                     "source": pa.array(sources, pa.string()).take(pa.array(mine[keep])),
                     "item": pa.array(sources, pa.string()).take(pa.array(theirs[keep])), "value": value[keep]})


def source_differences(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS,
                       text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Compare the sources of every language by their shares of the terms in ``least_docs`` of its documents or more.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for each other
    source of the language with the difference from it; part ``term`` the ``top_terms`` terms that the source uses more
    than its language does.  Values are billionths.  Ranks start at 1 for the highest value, ties by item.  Nulls count
    as empty strings.  A source without terms is compared like any other, one without a peer or a term has no rows, and
    an empty table gives an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (
        ("lang", lang_column), ("source", source_column), ("text", text_column))])
    counts = stored(texts.mapInArrow(_counted, _SCHEMA).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    common = stored(counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs).drop("docs"), "terms")
    shared = stored(counts.drop("docs").join(common, ["lang", "term"]), "shared-terms")

    # One row for each source: its occurrences, and how many terms and sources its language has.
    languages = counts.where("term is null").groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(
        common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
    totals = shared.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(
        languages, "lang").na.fill(0).withColumn("absent", F.expr(
            f"if(terms = 0, 0, {_share('0')})")).withColumns({
                "blocks": F.ceil(F.col("sources") / GROUPS).cast("int"),
                "ranges": F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int")}).withColumn(
        "home", F.pmod(F.xxhash64("source"), "blocks").cast("int")), "sources")

    known = shared.join(sources, ["lang", "source"])
    own = known.select("lang", "source", "term", F.expr(_share("n")).alias("share"), "absent", "home", "blocks",
                       F.pmod(F.xxhash64("term"), "ranges").cast("int").alias("range"))
    alone = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long"), "absent",
                           "home", "blocks", F.explode(F.expr("sequence(0, ranges - 1)")).alias("range"))
    # Every pair of blocks meets once for each range of terms, in both directions.
    met = own.unionAll(alone).withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = met.withColumn("way", F.explode(F.expr("if(with = home, array(0), array(0, 1))"))).selectExpr(
        "lang", "range", "if(way = 0, home, with) as block", "if(way = 0, with, home) as other", "source", "term",
        "share", "absent", "home")
    partial = met.groupBy("lang", "range", "block", "other").applyInArrow(
        _compared, "lang string, source string, item string, value long")
    absent = sources.select("lang", "source", "absent", "terms")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).join(
        absent, ["lang", "source"]).join(absent.select("lang", F.col("source").alias("item"), F.col("absent").alias(
            "its_absent")), ["lang", "item"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("value") + F.col("terms") * F.abs(F.col("absent") - F.col("its_absent"))).alias("value"))

    usual = _share("lang_n").replace("total", "lang_total")
    terms = known.where("n > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        (F.expr(_share("n")) - F.expr(usual)).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionAll(ranked(terms).where(F.col("rank") <= top_terms))


def document_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of every language, over all documents."""
    return source_differences(documents(spark, tables_dir))
