"""The language model against word counts, as a distribution over next words, and on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quipu.llm import language_model
from quipu.llm.language_model import text_probabilities

SCHEMA = "doc_id long, text string, word string, row long"  # the last two clash


def held_out(doc):
    return doc is not None and zlib.crc32(str(doc).encode()) % 10 == 0


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check_counts(rows, got):
    trained = Counter(t for doc, text, *_ in rows if doc is not None and not held_out(doc) for t in tokens(text))
    total, kinds = sum(trained.values()), len(trained)
    want = []
    for doc, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((trained[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        want.append((doc is None, doc or 0, held_out(doc), len(own), sum(trained[t] > 0 for t in own), total, round(base, 6)))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in got) == sorted(want)


@pytest.fixture(scope="module")
def rows():
    """Texts in two made-up tongues, so that the words before tell which words can follow."""
    pick = random.Random(8)
    tongues = [[f"{a}{i}" for i in range(40)] for a in "kÖ"]
    texts = [" ".join(pick.choices(tongues[i % 2], [1 / (j + 1) for j in range(40)], k=60)) for i in range(600)]
    return [*((i, t, "x", 0) for i, t in enumerate(texts)), (0, texts[0], "x", 0), (700, None, "x", 0), (701, "", "x", 0),
            (702, "  NEW\n\x85 new ", "x", 0), (None, "nobody", "x", 0), (703, "w " * 70_000, "x", 0)]


@pytest.mark.parametrize("frequent", [30, 32_768])
def test_scores(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    got = text_probabilities(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    check_counts(rows, got)
    out = [r for r in got if r.held_out and r.n_tokens == 61]
    gain = sum(r.score - r.base_score for r in out) / sum(r.n_tokens for r in out)
    assert len(out) > 30 and gain > (0.2 if frequent > 80 else 0.05)  # knowing the tongue is worth log10(2), 0.3


def test_probabilities_of_different_texts_sum_to_less_than_one(spark, rows):
    trained = [r for r in rows if r[0] is not None and r[0] < 600 and not held_out(r[0])]
    short = ["", "unseen", *sorted({w for r in trained for w in tokens(r[1])[:-1]})]
    asked = [i for i in range(1000, 3000) if held_out(i)][:len(short)]
    texts = [*trained, *((i, text, "x", 0) for i, text in zip(asked, short))]
    got = text_probabilities(spark.createDataFrame(texts, SCHEMA)).where("doc_id >= 1000").collect()
    assert len(got) == len(short) and sum(10 ** r.score for r in got) < 1


def test_without_training_texts(spark):
    alone = next(i for i in range(100) if held_out(i))
    frame = spark.createDataFrame([(alone, "some text", "x", 0)], SCHEMA)
    assert [(r.score, r.base_score, r.n_known, r.train_tokens) for r in text_probabilities(frame).collect()] == [(0, 0, 0, 0)]
    assert text_probabilities(frame.where("false")).count() == 0


def test_sums_of_short_and_long_runs():
    draw = np.random.default_rng(4)
    values, rows = draw.integers(-9, 9, (50, 3)).astype(np.float32), draw.integers(0, 50, 4000)
    first = np.append(np.arange(900), [900, 1500, 1502])  # more runs of one row than are added up one by one
    assert np.array_equal(language_model._sums(values, rows, first), np.add.reduceat(values[rows], first, axis=0))
