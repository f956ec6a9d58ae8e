"""Small hand-made tables with known answers, checked in order.

All hospitals, names, addresses and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from bedwatch.plans import audits
from bedwatch.schemas import MEASURES

INFO = [("H1", "PA", "Alpha", "1 A St"), ("H2", "PA", "Beta", "2 B St"),
        ("H3", "OH", "Gamma", "3 C St"), ("H4", "NY", "Delta", "4 D St"),
        ("H5", "TX", "Epsilon", "5 E St")]
# hospital, week, adult beds, pediatric beds, adult occupied, pediatric occupied, covid
WEEKLY = [
    ("H1", "2022-09-02", "100", "10", "7", "4", "9"),
    ("H1", "2022-09-09", "100", "10", "7", "5", "10"),
    ("H2", "2022-09-09", "50", "5", "7", "2", "4"),
    ("H3", "2022-09-09", "80", "8", "6", "3", "30"),
    ("H4", "2022-09-09", "20", "2", "7", "1", None),
    ("H5", "2022-09-09", "30", "3", "7", "1", "2"),
    ("H1", "2022-09-23", "100.25", "10.5", "7", "5.5", "16.5"),
    ("H2", "2022-09-23", "50", "5", "7", None, None),
    ("H3", "2022-09-23", "80", "8", "6", "1.5", "18"),
    ("H4", "2022-09-23", "20", "2", "4", "1", "3"),
    ("H5", "2022-09-23", "30", "3", "7", "1.5", "2"),
    ("H1", "2022-10-07", "999", "99", "7", "9", "99"),
]
QUALITY = [("H1", "2022-01-01", "4"), ("H1", "2022-10-01", "5"), ("H2", "2022-01-01", "2"),
           ("H3", "2022-01-01", "4"), ("H4", "2022-01-01", None)]


@pytest.fixture(scope="module")
def tables(spark):
    info = spark.createDataFrame(INFO, "hospital_pk string, state string, hospital_name string, "
                                       "address string")
    cols = ", ".join(f"{m} string" for m in (MEASURES[0], MEASURES[1], MEASURES[2], MEASURES[3],
                                             MEASURES[6]))
    raw = spark.createDataFrame(WEEKLY, f"hospital_pk string, collection_week string, {cols}")
    weekly = raw.selectExpr(
        "hospital_pk", "cast(collection_week as date) as collection_week",
        *[f"cast({m} as decimal(18,6)) as {m}" for m in raw.columns[2:]])
    quality = spark.createDataFrame(QUALITY, "hospital_pk string, update_time string, r string") \
        .selectExpr("hospital_pk", "cast(update_time as date) update_time",
                    "cast(r as decimal(18,6)) overall_quality_rating")
    return info, weekly, quality


AS_OF = dt.date(2022, 9, 30)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_display_rounds_half_even(spark):
    from bedwatch.functions.cleaning import whole_number_text
    df = spark.createDataFrame([(D("280.5"),), (D("281.5"),), (D("-2.5"),), (None,)],
                               "x decimal(38,6)")
    assert [r[0] for r in df.select(whole_number_text("x")).collect()] == ["280", "282", "-2", None]


def test_hospitals_and_facts_without_one(tables):
    info, weekly, quality = tables
    assert _rows(audits.count_hospitals(info)) == [(5,)]
    assert _rows(audits.orphan_fact_audit(weekly, quality, info)) == []
    found = audits.orphan_fact_audit(weekly, quality.unionByName(quality), info.where("hospital_pk not in ('H1', 'H5')"))
    day = dt.date
    assert sorted(_rows(found)) == [
        ("hospital_quality", "H1", day(2022, 1, 1)), ("hospital_quality", "H1", day(2022, 10, 1)),
        ("hospital_weekly", "H1", day(2022, 9, 2)), ("hospital_weekly", "H1", day(2022, 9, 9)),
        ("hospital_weekly", "H1", day(2022, 9, 23)), ("hospital_weekly", "H1", day(2022, 10, 7)),
        ("hospital_weekly", "H5", day(2022, 9, 9)), ("hospital_weekly", "H5", day(2022, 9, 23))]
