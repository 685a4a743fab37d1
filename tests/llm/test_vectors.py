"""Embedding operators against brute force, with nulls, zeros, copies and vectors that are not finite."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quipu.llm.cap_filters import similar_vectors
from quipu.llm.topk_search import top_products

SCHEMA = "id long, vector array<double>, label int"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    near = [centres[i % 12] + 0.22 * draw.normal(size=16) for i in range(240)]
    vectors = [*near, near[0], near[0] * 3, np.zeros(16)]
    made = [(i, [float(x) for x in v], i % 12 % 2) for i, v in enumerate(vectors)]
    return [*made, (300, None, 0), (301, [float("nan")] * 16, 0), (302, [None] * 16, 0), (303, made[0][1], None)]


def test_links_match_brute_force(spark, rows):
    fit = [r for r in rows if r[2] is not None and r[0] < 242]
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in fit])
    labels = np.array([r[2] for r in fit])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    least = np.arange(len(fit))
    for _ in fit:
        least = np.minimum(least, np.where(links, least, len(fit)).min(axis=1))
    got = {r.id: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows) and links.sum() > 500
    assert [(got[r[0]].n_links, got[r[0]].component_id) for r in fit] == [
        (int(n), int(c)) for n, c in zip(links.sum(axis=1), least)]
    assert all(got[i].n_links == 0 and got[i].kept for i in (242, 300, 301, 302, 303))


def test_top_products_match_brute_force(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("vector", F.transform("vector", lambda x: F.round(x * 8)))
    got = [tuple(r) for r in top_products(frame, F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()]
    good = [(i, np.array(v, float)) for i, v in frame.select("id", "vector").collect()
            if v and None not in v and np.isfinite(v).all()]
    want = []
    for i, q in good:
        if i % 20 == 0:
            best = sorted((-int(q @ v), j) for j, v in good if j != i)[:7]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert got == want


def test_top_products_of_very_different_lengths(spark, monkeypatch):
    """Small buckets and blocks, so that most of them hold nothing long enough for a query."""
    monkeypatch.setattr("quipu.llm.topk_search.BUCKET", 32)
    monkeypatch.setattr("quipu.llm.topk_search.BLOCK", 4)
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(size=(900, 8)) * 10 ** draw.uniform(0, 4, (900, 1)))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = top_products(frame, F.col("id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = [(q, j) for q in range(0, 900, 20) for j in np.lexsort((np.arange(900), -scores[q]))[:5]]
    assert [(r.query_id, r.id) for r in got] == want
    assert top_products(frame.where("false"), F.col("id") % 20 == 0).count() == 0


def test_top_products_shuffle_the_copied_queries(spark, rows):
    """Blocks of queries are copied for many buckets; broadcast, all copies would pass through Spark's driver."""
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("vector", F.transform("vector", lambda x: F.round(x * 8)))
    found = top_products(frame, F.col("id") % 20 == 0, k=5)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
