"""Final totals of recent weeks and lasting shifts. All figures are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedwatch.plans.outlook import LEAST_RUN, best_cuts, estimate_final_totals, lasting_shifts
from bedwatch.schemas import COVID

WEEKS = [dt.date(2022, 1, 7) + dt.timedelta(7 * i) for i in range(12)]


def lines(spark, rows):
    """``rows``: week, delay in weeks, number of lines, COVID beds on each."""
    data = [(f"h{i}", WEEKS[w], dt.datetime.combine(WEEKS[w] + dt.timedelta(7 * delay + 3), dt.time(23)), beds, None)
            for w, delay, n, beds in rows for i in range(n)]
    return spark.createDataFrame(data, f"hospital_pk string, collection_week date, received_at timestamp, {COVID} int, "
                                       "reject_reason string").withColumn(COVID, F.col(COVID).cast("decimal(18,6)"))


def test_recent_weeks_grow_like_older_ones(spark):
    stored = spark.createDataFrame([("x", WEEKS[0])], "hospital_pk string, collection_week date")
    delivered = lines(spark, [(0, 0, 9, 1), (1, 0, 10, 2), (1, 1, 10, 2), (1, 2, 5, 1), (2, 0, 10, 1), (2, 1, 20, 1),
                              (3, 0, 8, 3), (4, -1, 1, None)])
    late = lines(spark, [(3, 4, 50, 1)]).unionByName(lines(spark, [(2, 1, 5, 1)]).withColumn("reject_reason", F.lit("bad")))
    found = estimate_final_totals(delivered.unionByName(late), stored,
                                  F.lit(WEEKS[3] + dt.timedelta(3)), lambda rows: rows)
    # Growth after no week: (20 + 30) / (10 + 10); after one week: 25 / 20.
    assert [tuple(r) for r in found.orderBy("collection_week").collect()] == [
        (WEEKS[1], 25, D(45), 25.0, 45.0), (WEEKS[2], 30, D(30), 37.5, 37.5),
        (WEEKS[3], 8, D(24), 25.0, 75.0), (WEEKS[4], 1, None, 3.125, None)]


def test_no_new_week(spark):
    stored = spark.createDataFrame([("x", WEEKS[9])], "hospital_pk string, collection_week date")
    found = estimate_final_totals(lines(spark, [(1, 0, 3, 1)]), stored, F.lit(WEEKS[9]), lambda rows: rows)
    assert found.collect() == []


def cost(values, cuts):
    noise = np.mean(np.diff(values) ** 2) / 2
    runs = np.split(values, cuts)
    return sum(((r - r.mean()) ** 2).sum() for r in runs) + 3 * noise * np.log(len(values)) * len(cuts)


def all_cuts(n, start=0):
    yield []
    for at in range(start + LEAST_RUN, n - LEAST_RUN + 1):
        yield from ([at, *rest] for rest in all_cuts(n, at))


@pytest.mark.parametrize("seed", range(8))
def test_cuts_have_the_smallest_sum(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=17) + np.repeat(rng.integers(0, 6, 4), [5, 4, 4, 4])
    best = min(cost(values, cuts) for cuts in all_cuts(17))
    assert cost(values, best_cuts(values)) == pytest.approx(best)
    assert best_cuts(values + 1e6) == best_cuts(values)


def test_shifts_of_hospitals(spark):
    series = {"step": [1, 2, 1, 2, 11, 12, 11, None, 12], "flat": [5] * 9, "short": [0, 0, 0, 9, 9, 9, None, None, None]}
    rows = [(pk, WEEKS[i], v) for pk, values in series.items() for i, v in enumerate(values)]
    weekly = spark.createDataFrame(rows + rows[:2], f"hospital_pk string, collection_week date, {COVID} int")
    assert [tuple(r) for r in lasting_shifts(weekly).collect()] == [("step", WEEKS[4], 1.5, 11.5)]
