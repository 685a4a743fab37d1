"""Fatality risk of made-up accidents: laws that the estimates must keep."""

import random

from quipu.plans.accident_risk import accident_fatality_risk
from quipu.sources.tables import ROAD_ACCIDENTS
from tests.conftest import write_tables


def accidents(year, n, deaths, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        mode = "CHOQUE" if i % 2 else pick.choice(["DESPISTE", "ATROPELLO"])
        rows.append((f"{year}{pick.randint(1, 12):02d}{pick.randint(1, 28):02d}", pick.choice(["LIMA", "CUSCO", "PUNO"]), mode,
                     f"PE-{pick.randint(1, 40)}", "1", str(deaths(mode)), "1", f"{pick.randint(0, 23)}:10"))
    return rows


def test_single_year_has_no_estimates(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {ROAD_ACCIDENTS: accidents(2021, 5, lambda mode: 1, 3)})
    assert accident_fatality_risk(spark, folder).count() == 0
