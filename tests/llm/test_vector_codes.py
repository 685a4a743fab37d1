"""Vector codes against brute force, with ties, nulls, copies and vectors that are not finite."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quipu.llm.vector_codes import ENTRIES, NeighbourTree, vector_codes

SCHEMA = "id long, vector array<double>, label int, code string"  # the last one clashes


@pytest.mark.parametrize("spread", [3, 40, 1 << 25])
def test_tree_finds_the_lowest_nearest_entry(spread):
    draw = np.random.default_rng(spread % 97)
    points, queries = (draw.integers(-spread, spread + 1, (n, 5)) for n in (ENTRIES, 4000))
    distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    found, best = NeighbourTree(points).nearest(queries)
    assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def brute_force(rows):
    kept = sorted((i, [int(np.floor(1024 * x)) for x in v], label) for i, v, label, _ in rows
                  if v and None not in v and np.isfinite(v).all())
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, -1).transpose(1, 0, 2)
    books = [part[:ENTRIES].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book) ** 2).sum(axis=2)
    for _ in range(4):
        for part, book in zip(parts, books):
            own = nearest(part, book).argmin(axis=1)
            for e in np.unique(own):
                book[e] = part[own == e].sum(axis=0) // (own == e).sum()
    distances = [nearest(part, book) for part, book in zip(parts, books)]
    codes = ["".join(f"{d[i].argmin():02x}" for d in distances) for i in range(len(kept))]
    errors = [sum(int(d[i].min()) for d in distances) for i in range(len(kept))]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, c, e, by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("n", [600, 40])
def test_codes_match_brute_force(spark, n):
    draw = np.random.default_rng(n)
    vectors = draw.normal(size=(n, 8)).round(1).tolist()
    rows = [(i, v, i % 3 if i % 7 else None, "x") for i, v in enumerate(vectors)]
    rows += [(n, vectors[5], 1, "x"), (n + 1, None, 1, "x"), (n + 2, [None] * 8, 1, "x"),
             (n + 3, [float("nan")] * 8, None, "x"), (n + 4, [float("inf")] * 8, 0, "x"), (n + 5, [], 0, "x")]
    got = [tuple(r) for r in vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("id").collect()]
    assert got == brute_force(rows)


def test_empty_table_has_no_codes(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
