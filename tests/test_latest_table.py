"""The updatable table of latest versions: what a batch writes, replays and full buckets."""

import random

from quipu.operators.relational import latest_row_per_key
from quipu.streaming.latest import MOST_CHANGES, merge_latest, read_latest, table_files

SCHEMA = "k string, g int, seen int, value string"
KEY, VERSION = ["k", "g"], ["seen", "value"]


def test_small_batch_writes_only_its_buckets(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = [(f"k{i}", i % 3, 1, "old") for i in range(500)]
    merge_latest(spark.createDataFrame(rows, SCHEMA), table, KEY, VERSION)
    _, before = table_files(spark, table)
    changed = [(f"k{i}", i % 3, 2, "new") for i in range(10)]
    merge_latest(spark.createDataFrame(changed, SCHEMA), table, KEY, VERSION)
    number, after = table_files(spark, table)
    added = set(after) - set(before)
    assert number == 2 and set(before) <= set(after) and 1 <= len(added) <= 10
    assert spark.read.parquet(*[f.path for f in added]).count() == 10
    got = {r.k: r.value for r in read_latest(spark, table, spark.createDataFrame([], SCHEMA).schema, KEY, VERSION).collect()}
    assert got == {f"k{i}": "new" if i < 10 else "old" for i in range(500)}


def test_any_order_with_replays_gives_the_latest_versions(spark, tmp_path):
    table, draw = str(tmp_path / "table"), random.Random(4)
    batches = [[(draw.choice(["a", "b", None]), draw.choice([1, None]), draw.choice([1, 2, 3, None]), draw.choice(["x", None]))
                for _ in range(6)] for _ in range(MOST_CHANGES + 3)]
    for i, batch in enumerate([*batches, batches[0], []]):
        merge_latest(spark.createDataFrame(batch, SCHEMA), table, KEY, VERSION, buckets=2 if i % 4 else 3)
    rows = spark.createDataFrame(sum(batches, []), SCHEMA)
    got = read_latest(spark, table, rows.schema, KEY, VERSION).collect()
    assert sorted(map(str, got)) == sorted(map(str, latest_row_per_key(rows, KEY, VERSION).collect()))
    best = {}
    for k, g, *version in sum(batches, []):
        order = [(v is not None, v or 0) if i == 0 else (v is not None, v or "") for i, v in enumerate(version)]
        best[k, g] = max(best.get((k, g), (order, version)), (order, version), key=lambda b: b[0])
    assert {(r.k, r.g): [r.seen, r.value] for r in got} == {key: b[1] for key, b in best.items()}
    held = [f.bucket for f in table_files(spark, table)[1]]
    assert max(held.count(b) for b in held) <= MOST_CHANGES


def test_table_without_batches_is_empty(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    assert read_latest(spark, str(tmp_path / "none"), schema, KEY, VERSION).count() == 0
    merge_latest(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), KEY, VERSION)
    assert read_latest(spark, str(tmp_path / "none"), schema, KEY, VERSION).count() == 0
