"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it when the two are close enough: within a cap around the vector that is just
wide enough for a fixed number of filters, since caps of one width leave some vectors without any.  Directions are structured: after a random
turn the coordinates fall into two blocks, each with a random codebook, and every pair of codewords is a filter.
All filters that a vector passes are listed from its products with the codewords alone.  Vectors that pass a common
filter are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.components import components
from quipu.llm.store import embeddings, stored
from quipu.llm.vectors import matrix, usable

CODEWORDS, BLOCKS = 128, 2  # 128^2 filters
PASSED = 32  # the cap of a vector is as wide as its so many nearest filters; at a cosine of 0.93 half of them are shared
GROUP = 256  # vectors of a filter that are compared together with another such group


class ProductCode:
    """Random directions as combinations of one codeword from each block of turned coordinates."""

    def __init__(self, width: int, seed: int = 9):
        random = np.random.default_rng(seed)
        self.turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        self.edges = np.linspace(0, width, BLOCKS + 1).astype(int)
        self.books = []
        for a, b in zip(self.edges[:-1], self.edges[1:]):
            book = random.normal(size=(CODEWORDS, b - a))
            norms = np.linalg.norm(book, axis=1, keepdims=True)
            self.books.append(book / np.where(norms > 0, norms, 1) * np.sqrt(b - a))  # unit variance over all of them

    def filters(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The sorted numbers of all filters that each unit vector passes."""
        turned = vectors @ self.turn
        first, second = (turned[:, a:b] @ book.T for a, b, book in zip(self.edges[:-1], self.edges[1:], self.books))
        found = []
        for x, y in zip(first, second):
            # A vector's best PASSED pairs combine its best PASSED codewords of each block.
            best = np.sort(x)[-PASSED:][:, None] + np.sort(y)[-PASSED:]
            cap = np.partition(best.ravel(), -PASSED)[-PASSED]
            hopeful = np.flatnonzero(x + y.max() >= cap)
            at, last = np.nonzero(x[hopeful][:, None] + y >= cap)
            found.append((hopeful[at] * CODEWORDS + last).astype(np.int32))
        return found


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _filtered(kind: str):
    """Every vector as ``kind`` (a NumPy type that holds it exactly) with the filters it passes."""
    return lambda parts: _filter_batches(parts, kind)


def _filter_batches(parts: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    codes: dict[int, ProductCode] = {}
    for part in parts:
        vectors = part.column("vector")
        widths = np.diff(vectors.offsets.to_numpy())
        units, filters = [b""] * len(widths), [None] * len(widths)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            x = matrix(vectors.take(pa.array(own)))
            code = codes.get(width) or codes.setdefault(width, ProductCode(width))
            for i, unit, passed in zip(own, x, code.filters(_units(x))):
                units[i], filters[i] = unit.astype(kind).tobytes(), passed
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), part.column("item"), part.column("n"), pa.array(units, pa.binary()),
             pa.array([f.astype(np.int16).tobytes() for f in filters], pa.binary()), pa.array(filters, pa.list_(pa.int32()))],
            ["label", "item", "n", "values", "passed", "filters"])


def _spanning(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row of its component."""
    least = np.arange(len(links))
    while True:
        near = np.where(links, least, len(links)).min(axis=1)
        new = np.minimum(least, near)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _compared(cosine: float, kind: str):
    """Links between two groups of a filter: how many each vector gains, and enough of them to connect what is linked.

    A link counts at the lowest filter that both vectors pass, so it counts once.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out: list[tuple[int, int, int]] = []
            for i in range(part.num_rows):
                row = part.slice(i, 1).to_pylist()[0]
                both = row["one"] if row["same"] else row["one"] + row["two"]
                by_width: dict[int, list] = {}
                for member in both:
                    by_width.setdefault(len(member["values"]), []).append(member)
                split = {m["item"] for m in row["one"]}
                for members in by_width.values():
                    x = _units(np.stack([np.frombuffer(m["values"], kind) for m in members]).astype(float))
                    links = x @ x.T >= cosine
                    np.fill_diagonal(links, False)
                    side = np.array([m["item"] in split for m in members])
                    if not row["same"]:
                        links &= side[:, None] != side
                    own = np.flatnonzero(links.any(axis=1))
                    if not len(own):
                        continue
                    links = links[np.ix_(own, own)]
                    items = np.array([members[j]["item"] for j in own])
                    weights = np.array([members[j]["n"] for j in own])
                    passed = [np.frombuffer(members[j]["passed"], np.int16) for j in own]
                    earlier = [p[p < row["filter"]] for p in passed]
                    names, places = np.unique(np.concatenate(earlier), return_inverse=True)
                    table = np.zeros((len(own), max(1, len(names))), np.float32)
                    table[np.repeat(np.arange(len(own)), [len(p) for p in earlier]), places] = 1
                    gained = (links & (table @ table.T == 0)) @ weights
                    out += zip(items.tolist(), items[_spanning(links)].tolist(), gained.tolist())
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(3)],
                                             ["item", "other", "gained"])
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link rows of the same ``label`` whose vectors have a cosine of at least ``cosine``.

    ``vectors`` has ``id``, ``vector`` and ``label``.  Returns one row for each of them: ``id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept`` (whether it is that row).  Equal vectors are
    compared once.  Rows without a label or an id, and vectors that are null, zero or not finite, link with nothing.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), "vector", "label")
    fit = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")) & F.coalesce(
        F.exists("vector", lambda x: x != 0), F.lit(False))
    same = stored(rows.where(fit).groupBy("label", F.col("vector").cast("array<double>").alias("vector")).agg(
        F.min("id").alias("item"), F.count(F.lit(1)).alias("n")), "distinct")
    kind = "f4" if vectors.schema["vector"].dataType.elementType.typeName() == "float" else "f8"
    label_type = same.schema["label"].dataType.simpleString()
    coded = stored(same.mapInArrow(_filtered(kind), f"label {label_type}, item long, n long, values binary, passed binary, "
                                              "filters array<int>"), "filtered")
    sizes = coded.select("label", F.explode("filters").alias("filter")).groupBy("label", "filter").count().where("count > 1")
    member = coded.withColumn("filter", F.explode("filters")).join(sizes, ["label", "filter"])
    groups = stored(member.groupBy("label", "filter", "count", F.pmod(
        F.xxhash64("item"), F.ceil(F.col("count") / GROUP)).cast("int").alias("part")).agg(
        F.collect_list(F.struct("item", "n", "values", "passed")).alias("members")), "groups")
    # Every group is compared with itself; only those of filters with several groups are joined with others.
    alone = groups.select("filter", F.col("members").alias("one"), F.expr("slice(members, 1, 0)").alias("two"),
                          F.lit(True).alias("same"))
    split = groups.where(F.col("count") > GROUP)
    met = alone.unionAll(split.withColumnRenamed("members", "one").join(split.select(
        "label", "filter", F.col("part").alias("other"), F.col("members").alias("two")), ["label", "filter"]).where(
        "part < other").select("filter", "one", "two", F.lit(False)))
    links = stored(met.mapInArrow(_compared(cosine, kind), "item long, other long, gained long"), "links")
    found = components(links.select(F.col("item").alias("u"), F.col("other").alias("v")))
    gained = links.groupBy("item").agg(F.sum("gained").alias("gained"))
    named = same.join(gained, "item", "left").join(found, "item", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("gained", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"))
    matched = rows.where(fit).withColumn("vector", F.col("vector").cast("array<double>")).join(
        named, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")))
    return matched.select("id", "n_links", "component_id").unionAll(
        rows.where(~fit).select("id", F.lit(0).cast("long"), "id")).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: equal labels and a cosine of 0.93 or more."""
    return similar_vectors(embeddings(spark, tables_dir).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")).withColumnRenamed("id", "vec_id")
