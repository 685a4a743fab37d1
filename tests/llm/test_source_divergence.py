"""Differences between sources against a brute-force count, with nulls, odd characters and sources without terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quipu.llm import source_divergence
from quipu.llm.source_divergence import source_differences

SCHEMA = "doc_id long, text string, lang string, source string, term string"  # the last one clashes


def brute_force(rows, least_docs, top_terms):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in seen[lang].items() if n >= least_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        usual, all_shares = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for source, p in all_shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in all_shares.items() if other != source]
            more = [(usual[t] - p[t], t.encode()) for t in kept if own[source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top_terms])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    terms = ["Casa", "río", "ÉTÉ", "été", "don't", "x1y", "日本", "the", "of", "rare", "ab", "cd", "ef", "gh"]
    made = [(i, pick.choice(", _-").join(pick.choices(terms[pick.randrange(8):], k=pick.randrange(30))),
             pick.choice(["en", "es", None]), f"s{pick.randrange(9)}", "x") for i in range(300)]
    return [*made, made[0], (301, None, "en", "empty", "x"), (302, "12 3", "en", None, "x"), (303, "lonely", "fr", "s1", "x")]


@pytest.mark.parametrize(("groups", "terms"), [(64, 16384), (2, 3)])
def test_differences_match_brute_force(spark, rows, monkeypatch, groups, terms):
    monkeypatch.setattr(source_divergence, "GROUPS", groups)
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    got = source_differences(spark.createDataFrame(rows, SCHEMA).repartition(3), least_docs=20, top_terms=4)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 20, 4)


def test_tables_without_terms(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert source_differences(frame.where("false")).count() == 0
    got = source_differences(frame.where("lang = 'en'"), least_docs=10_000).collect()
    assert got and all(r.part == "pair" and r.value == 0 for r in got)
