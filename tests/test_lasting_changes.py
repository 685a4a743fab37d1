"""Company names, revised bills, swarms, road stretches and level shifts, against brute force and made-up small tables."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from quipu.operators.segments import level_segments
from quipu.plans import billing_history, energy_levels, road_hotspots, seismic, unrest
from quipu.plans.energy_market import current_lines
from quipu.plans.electricity import read_billing_export
from quipu.sources.tables import POWER_BILLING, ROAD_ACCIDENTS, SEISMIC_EVENTS, SEISMIC_SCHEMA
from quipu.streaming import jobs
from quipu.streaming.core import run_to_end
from tests.conftest import write_tables


def billing(month, name="X", company="A", cut="20240131", supplies=10, consumption=2.0, system="S1"):
    return (month, "20240201", cut, company, name, "PRIVADAS", 1, "BT5B", "Comercial", system, supplies, consumption)


def test_every_current_line_bears_one_name(spark, odd_dir):
    raw = read_billing_export(spark, odd_dir)
    periods = sorted((r.COD_EMPRESA, r.valid_from, r.valid_to) for r in billing_history.company_name_periods(raw).collect())
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(periods, periods[1:]))
    got = billing_history.energy_by_company_name(spark, odd_dir).collect()
    assert sum(r.line_count for r in got) == current_lines(raw).count()


def test_revisions_compare_first_and_latest_version(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {POWER_BILLING: [
        billing("202001", cut="1", supplies=10), billing("202001", cut="2", supplies=99), billing("202001", cut="3", supplies=15),
        billing("202001", system="S2"), billing("202001", system="S2"), billing("202002", supplies=0),
        billing("202002", cut=None, system="S3", consumption=None), billing("202002", cut="1", system="S3")]})
    got = billing_history.billing_revisions(spark, folder).orderBy("MES_FACTURACION").collect()
    assert [tuple(r) for r in got] == [("202001", "A", 2, 1, 40.0, 10.0, 25.0), ("202002", "A", 2, 1, 0.0, 20.0, 0.0)]


def event(time, energy=1.0, volcano="MISTI"):
    return (int(f"{time:%Y%m%d}"), int(f"{time:%H%M%S}"), 20240101, "040101", time.year, "AREQUIPA", "C", "VT", 1.0, 1.0,
            energy, volcano)


def test_late_event_joins_two_swarms(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    noon = dt.datetime(2023, 12, 31, 12)
    at = lambda hours: noon + dt.timedelta(hours=hours)
    first = [event(at(h), e) for h, e in ((0, 1.0), (1, 5.0), (2, None), (3, 5.0), (4, 1.0))]
    second = [event(at(h)) for h in (16, 17, 18, 19, 25)] + [event(at(31.001)), event(at(1), 9.0, "UBINAS")]
    found = []
    for wave, rows in enumerate([first, second, [event(at(10))]]):
        spark.createDataFrame(rows, SEISMIC_SCHEMA).write.parquet(f"{landing}/{wave}")
        run_to_end(jobs.seismic_swarm_stream(spark, landing, table, checkpoint))
        found.append(sorted(tuple(r) for r in jobs.read_swarms(spark, table).collect()))
    one, two = ("MISTI", at(0), at(4), 5, 12.0, at(1)), ("MISTI", at(16), at(25), 5, 5.0, at(16))
    assert found == [[one], [one, two], [("MISTI", at(0), at(25), 11, 18.0, at(1))]]


def test_swarms_match_a_plain_search(spark, odd_dir):
    events = seismic.clean_event_rows(seismic.read_seismic_export(spark, odd_dir))
    by_volcano, want = {}, []
    for r in events.select("VOLCAN", "DATETIME_UTC").collect():
        by_volcano.setdefault(r[0], []).append(r[1])
    for volcano, times in by_volcano.items():
        times.sort()
        cuts = [0, *[i for i in range(1, len(times)) if times[i] - times[i - 1] > dt.timedelta(hours=6)], len(times)]
        want += [(volcano, times[a], times[b - 1], b - a) for a, b in zip(cuts, cuts[1:]) if b - a >= 5]
    assert sorted(tuple(r)[:4] for r in unrest.swarms(events).collect()) == sorted(want)


def test_stretches_are_chosen_worst_first(spark, tmp_path, odd_dir):
    def accident(km, hurt, road="PE-1"):
        return ("20230714", "LIMA", "CHOQUE", road, str(km), "0", str(hurt), "08:30")
    folder = write_tables(spark, tmp_path, {ROAD_ACCIDENTS: [
        accident(1, 1), accident(4, 3), accident(6, 0), accident(8, 4), accident(9, 2), accident(14, 1), accident(3, 6, "PE-2")]})
    got = road_hotspots.worst_road_stretches(spark, folder).orderBy("road", "stretch_rank").collect()
    assert [(r.road, r.start_km, r.end_km, r.accident_count, r.severity, r.stretch_rank) for r in got] == [
        ("PE-1", 4, 8, 3, 7, 1), ("PE-1", 9, 13, 1, 2, 2), ("PE-1", 14, 18, 1, 1, 3), ("PE-2", 3, 7, 1, 6, 1)]
    harm = {(r.road, r.km): r.severity for r in road_hotspots.harm_by_kilometre(spark, odd_dir).collect()}
    want = []
    for road in {r for r, _ in harm}:
        left = {k: sum(harm.get((road, k + i), 0) for i in range(5)) for r, k in harm if r == road and harm[r, k] > 0}
        rank = 0
        while left:
            best, rank = min(left, key=lambda k: (-left[k], k)), rank + 1
            want.append((road, best, left[best], rank))
            left = {k: s for k, s in left.items() if abs(k - best) >= 5}
    got = road_hotspots.worst_road_stretches(spark, odd_dir).collect()
    assert sorted((r.road, r.start_km, r.severity, r.stretch_rank) for r in got) == sorted(want)


def cheapest(values, least=3):
    """The segments by trying every way to cut."""
    n, price = len(values), 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    ways = [(0, *cuts) for k in range(n // least) for cuts in combinations(range(least, n - least + 1), k)
            if all(b - a >= least for a, b in zip((0, *cuts), cuts))]
    cost = lambda starts: sum(((p - p.mean()) ** 2).sum() + price for p in np.split(values, starts[1:]))
    return list(min(ways, key=lambda s: (round(cost(s), 6), len(s), s)))


def test_segments_match_every_way_to_cut():
    draw = np.random.default_rng(8)
    for n in (6, 7, 10, 13):
        for _ in range(20):
            values = draw.integers(0, 4, n) + 6.0 * (np.arange(n) >= draw.integers(1, n))
            assert level_segments(values) == cheapest(values), values
    assert level_segments(np.full(40, 0.1)) == level_segments(np.arange(5)) == [0]


def test_shifted_levels_are_found(spark, tmp_path):
    months = [f"{y}{m:02d}" for y in (2020, 2021) for m in range(1, 13)]
    bills = [billing(m, supplies=(10 if i < 14 else 25) + i % 2) for i, m in enumerate(months)] + [
        billing(m, company="B") for m in months] + [billing("2021xx")]
    folder = write_tables(spark, tmp_path, {POWER_BILLING: bills, SEISMIC_EVENTS: [
        event(dt.datetime(2020, 1, 5), 3.0), event(dt.datetime(2020, 3, 5), None)]})
    got = energy_levels.energy_level_shifts(spark, folder).orderBy("source", "series", "start_month").collect()
    assert [tuple(r)[:5] for r in got] == [
        ("billing", "A", "2020-01", "2021-02", 14), ("billing", "A", "2021-03", "2021-12", 10),
        ("billing", "B", "2020-01", "2021-12", 24), ("seismic", "MISTI", "2020-01", "2020-03", 3)]
    assert [r.mean_value for r in got] == pytest.approx([21.0, 51.0, 20.0, 1.0])
    assert [r.change_pct for r in got] == [None, pytest.approx(100 * 30 / 21), None, None]
