"""Schools under several codes, against a comparison of all pairs."""

import random
import unicodedata

from quipu.operators.links import linked_groups
from quipu.operators.similar_names import similar_names
from quipu.plans.school_codes import schools_with_several_codes
from quipu.sources.tables import SCHOOL_CENSUS
from tests.conftest import write_tables


def key(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).upper()
    return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in plain).split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def schools_of(rows):
    rows = [(r[0], key(r[1]), r[4:7]) for r in rows if None not in r[4:7] and key(r[1])]
    school = {code: code for code, *_ in rows}

    def root(code):
        return code if school[code] == code else root(school[code])
    for i, (a, x, here) in enumerate(rows):
        for b, y, there in rows[i + 1:]:
            digits = [[c for c in k if c.isdecimal()] for k in (x, y)]
            if here == there and digits[0] == digits[1] and edits(x, y) * 10 <= max(len(x), len(y)):
                low, high = sorted((root(a), root(b)))
                school[high] = low
    codes = [root(c) for c in school]
    return sorted((c, root(c), codes.count(root(c))) for c in school if codes.count(root(c)) > 1)


def row(code, name, district="MIRAFLORES", province="LIMA"):
    return (code, name, "2.Primaria", "1.Pública", "LIMA", province, district, "1.Urbana", *[1] * 11)


def test_matches_a_comparison_of_all_pairs(spark, tmp_path):
    draw = random.Random(5)
    names = ["Señor de los Milagros 1024", "José Carlos Mariátegui", "San Martín", "AAAAAAAAAAAAAAAAAAAA", "I.E. Nº 7 Santa Rosa de Lima"]
    rows = [row(1, " - "), row(2, "SAN MARTIN", None), row(3, "san  martín."), row(3, "San Martin"), row(4, "San Martín!")]
    for code in range(5, 90):
        name = list(draw.choice(names))
        for _ in range(draw.choice([0, 1, 1, 2, 3, 4])):
            at = draw.randrange(len(name))
            name[at:at + draw.choice([0, 1])] = draw.choice(["", "x", "É", " ", "3"])
        rows.append(row(code, "".join(name), draw.choice(["MIRAFLORES", "ATE"])))
    draw.shuffle(rows)
    folder = write_tables(spark, tmp_path, {SCHOOL_CENSUS: rows})
    got = sorted(tuple(r) for r in schools_with_several_codes(spark, folder).collect())
    assert got == schools_of(rows) and len({r[1] for r in got}) > 5


def test_names_of_any_length_are_linked_by_one_unchanged_piece(spark):
    draw = random.Random(8)
    names = set()
    for length in [8, 9, 10, 19, 20, 21, 40, 75] * 3:
        start = [draw.choice("ABC") for _ in range(length)]
        for _ in range(8):
            name = start[:]
            for _ in range(draw.randint(0, length // 10 + 1)):
                at = draw.randrange(len(name))
                name[at:at + draw.choice([0, 1])] = draw.choice(["", "A", "D"])
            names.add((draw.choice(["X", "Y"]), "".join(name)))
    rows = [(place, name, i) for i, (place, name) in enumerate(sorted(names))]
    got = similar_names(spark.createDataFrame(rows, "place string, name string, code long"), ["place"], "code").collect()
    expected = {(i, j) for p, a, i in rows for q, b, j in rows[i + 1:] if p == q and edits(a, b) * 10 <= max(len(a), len(b))}
    assert sorted(tuple(sorted(r)) for r in got) == sorted(expected) and len(expected) > 50


def test_long_chains_become_one_group(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (103, 101)]
    got = {r.item: r.least for r in linked_groups(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 100: 100, 101: 100, 103: 100}
    assert linked_groups(spark.createDataFrame([], "u long, v long")).count() == 0
