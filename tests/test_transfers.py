"""Nearest hospitals with free ICU beds, against a search through all of them.

All hospitals are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest

from bedwatch.plans.transfers import icu_transfer_options
from bedwatch.schemas import ICU_BEDS, ICU_USED

WEEK = dt.date(2022, 9, 23)
WEEKLY = f"hospital_pk string, collection_week date, {ICU_BEDS} decimal(18,6), {ICU_USED} decimal(18,6)"
INFO = "hospital_pk string, longitude decimal(18,6), latitude decimal(18,6)"


def distance(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = (math.sin((lat_a - lat_b) / 2) ** 2
         + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def run(spark, hospitals, k, more=()):
    """``hospitals``: id, beds, used, longitude, latitude."""
    number = lambda x: None if x is None else D(str(x))
    weekly = [(pk, WEEK, number(beds), number(used)) for pk, beds, used, *_ in hospitals]
    info = [(pk, number(lon), number(lat)) for pk, _, _, lon, lat in hospitals]
    found = icu_transfer_options(spark.createDataFrame([*weekly, *more], WEEKLY), spark.createDataFrame(info, INFO),
                                 "2022-09-30", k, lambda rows: rows.checkpoint())
    return sorted(map(tuple, found.collect()))


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))


@pytest.mark.parametrize("spread,n_options", [(180, 60), (1, 60), (180, 2)])
def test_same_as_full_search(spark, spread, n_options):
    rng = random.Random(n_options + spread)
    place = lambda: (round(rng.uniform(-spread, spread), 6), round(rng.uniform(-spread, spread) / 2, 6))
    hospitals = [(f"F{i:03}", 10, 9.5, *place()) for i in range(40)]
    hospitals += [(f"O{i:03}", 10, rng.choice([2, 9]), *place()) for i in range(n_options)]
    want = []
    for pk, _, _, *here in hospitals[:40]:
        near = sorted((distance(here, there), other, D(beds) - D(used)) for other, beds, used, *there in hospitals[40:])
        want += [(pk, i, other, free, far) for i, (far, other, free) in enumerate(near[:3], 1)]
    found = run(spark, hospitals, 3)
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert all(abs(a[4] - b[4]) < 1e-6 for a, b in zip(found, want, strict=True))


def test_date_line_poles_ties_and_gaps(spark):
    full, free = (5, 4.5), (5, 4)
    hospitals = [
        ("west", *full, -179.9, 10), ("east", *free, 179.9, 10), ("far", *free, 170, 10),
        ("pole", *full, 0, 89.9), ("other-side", *free, 180, 89.9),
        ("twin-b", *free, -100, 40), ("twin-a", *free, -100, 40), ("next", *full, -100, 40),
        ("no place", *full, None, 40), ("no figures", None, 1, -100, 40)]
    old = [("twin-a", dt.date(2022, 9, 16), D(5), D(5)), ("unknown", WEEK, D(9), D(1))]
    nearest = {(r[0], r[1]): r[2] for r in run(spark, hospitals, 2, old)}
    assert nearest == {("west", 1): "east", ("west", 2): "far", ("pole", 1): "other-side", ("pole", 2): "twin-a",
                       ("next", 1): "twin-a", ("next", 2): "twin-b"}


def test_no_option(spark):
    assert run(spark, [("a", 1, 1, 0, 0), ("b", 1, 1, 1, 1)], 3) == []
    assert run(spark, [("a", 2, 1, 0, 0)], 3) == []
