"""The loaders on two small CSV files with one outcome per line.

Every hospital, name, address and value below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bedwatch.plans.store import HospitalStore
from bedwatch.schemas import MEASURES
from bedwatch.sources.csv_feed import read_quality_csv, read_weekly_csv

QUALITY_CSV = "\n".join([
    "Facility ID,Facility Name,Address,City,State,ZIP Code,Hospital Type,Hospital Ownership,"
    "Emergency Services,Hospital overall rating,Unused",
    '010001,Alpha,"1 A St, Suite ""B""",Erie,PA,01234,Acute Care,Private,Yes,4,x',
    "01002F,Beta,2 B St,Erie,PA,16501,Acute Care,Government,No,Not Available,x",
    "010003,Gamma,3 C St,Akron,OH,44301,Acute Care,Private,Yes,0,x",
    "010004,Delta,4 D St,Troy,NY,12180,Childrens,Private,Maybe,3,x",
    "010001,Alpha Again,1 A St,Erie,PA,01234,Acute Care,Private,Yes,5,x",
    "010005,Epsilon,5 E St,Waco,TX,76701,Acute Care,Private,Yes,6,x",
]) + "\n"

WEEKLY_HEADER = ("hospital_pk,collection_week,state,hospital_name,address,city,zip,fips_code,"
                 "geocoded_hospital_address," + ",".join(MEASURES))
WEEKLY_ROWS = """010001,2022-09-23,PA,Alpha Renamed,1 A St,,01234,42049,POINT (-80.08 42.12),100,10,7,5,8,4,16.5,2
010006,2022-09-23,OH,Zeta Bad,6 F St,Akron,44301,39001,POINT (-1 1),-1,1,7,1,1,1,1,1
010006,2022-09-23,OH,Zeta,6 F St,Akron,44301,39153,POINT (-81.5 41.08),-999999,-999999.0,7,NA,1,1,0,1
010006,2022-09-23,OH,Zeta Dup,6 F St,Akron,44301,39002,POINT (-2 2),9,1,7,1,1,1,1,1
010006,2022/09/16,OH,Zeta Older,6 F St,Akron,44301,39003,POINT (-3 3),9,1,7,1,1,1,1,1
010007,2022-09-23,PAX,Eta,7 G St,Erie,16501,42049,,9,1,7,1,1,1,1,1
010008,,PA,Theta,8 H St,Erie,16501,42049,,9,1,7,1,1,1,1,1
010009,2022-02-30,PA,Iota,9 I St,Erie,16501,42049,,9,1,7,1,1,1,1,1
010010,2022-09-23,PA,Kappa,10 J St,Erie,16501,42049,,abc,1,7,1,1,1,1,1
010011,2022-09-23,PA,Lambda,11 K St,Erie,16501,,,9,1,7,1,1,1,1,1
010012,2022-09-23,PA,Mu,12 L St,Erie,16501,42049,POINT (oops),9,1,7,1,1,1,1,1
"""
WEEKLY_OUTCOMES = [None, "negative_measure", None, "duplicate_in_batch", None, "state_too_long",
                   "null_key", "bad_date", "bad_number", None, "bad_point"]
QUALITY_OUTCOMES = [None, None, "nonpositive_rating", "bad_boolean", "duplicate_in_batch", None]


@pytest.fixture(scope="module")
def loaded(spark):
    folder = tempfile.mkdtemp(prefix="bedwatch-fixture-")
    qpath, wpath = os.path.join(folder, "quality.csv"), os.path.join(folder, "weekly.csv")
    with open(qpath, "w") as f:
        f.write(QUALITY_CSV)
    with open(wpath, "w") as f:
        f.write(WEEKLY_HEADER + "\n" + WEEKLY_ROWS)
    store = HospitalStore(spark, os.path.join(folder, "warehouse"))
    qfeed = read_quality_csv(spark, qpath, "2022-01-01", received_at=dt.datetime(2022, 1, 2))
    wfeed = read_weekly_csv(spark, wpath, received_at=dt.datetime(2022, 9, 30))
    qcounts = store.load_quality(qfeed).collect()
    wcounts = store.load_weekly(wfeed).collect()
    return store, folder, qcounts, wcounts, wfeed


def test_quality_outcomes_and_counts(loaded):
    store, _, qcounts, _, _ = loaded
    got = [r["reject_reason"] for r in store.outcomes("quality").orderBy("line_no").collect()]
    assert got == QUALITY_OUTCOMES
    (row,) = qcounts
    assert (row["accepted"], row["rejected"], row["new_hospitals"]) == (3, 3, 3)


def test_weekly_outcomes_and_counts(loaded):
    store, _, _, wcounts, _ = loaded
    got = [r["reject_reason"] for r in store.outcomes("weekly").orderBy("line_no").collect()]
    assert got == WEEKLY_OUTCOMES
    (row,) = wcounts
    assert (row["accepted"], row["rejected"], row["new_hospitals"]) == (4, 7, 2)


def test_final_dimension(loaded):
    store = loaded[0]
    got = sorted(tuple(r) for r in store.dimension().collect())
    assert [r[:6] for r in got] == [
        ("010001", "PA", "Alpha Renamed", "1 A St", None, "01234"),
        ("010005", "TX", "Epsilon", "5 E St", "Waco", "76701"),
        ("010006", "OH", "Zeta Older", "6 F St", "Akron", "44301"),
        ("010011", "PA", "Lambda", "11 K St", "Erie", "16501"),
        ("01002F", "PA", "Beta", "2 B St", "Erie", "16501")]
    zeta = [r for r in got if r[0] == "010006"][0]
    assert zeta[6] == "39153" and float(zeta[7]) == -81.5 and float(zeta[8]) == 41.08
    assert [r[6:] for r in got if r[0] == "010001"] == [(None, None, None)]


def test_reload_under_new_name_changes_nothing(loaded, spark):
    store, _, _, _, wfeed = loaded
    before = sorted(tuple(r) for r in store.tables().weekly.collect())
    again = wfeed.withColumn("feed_file", F.lit("weekly-resend.csv")).withColumn(
        "received_at", F.lit(dt.datetime(2022, 10, 1)))
    (row,) = store.load_weekly(again).collect()
    assert (row["accepted"], row["new_hospitals"]) == (0, 0)
    reasons = {r["line_no"]: r["reject_reason"] for r in store.outcomes("weekly")
               .where(F.col("feed_file") == "weekly-resend.csv").collect()}
    assert [reasons[i] for i in (1, 3, 4, 5, 10)] == ["duplicate_existing"] * 5
    assert sorted(tuple(r) for r in store.tables().weekly.collect()) == before


def test_rejects_written_as_csv(loaded, spark):
    store, folder, *_ = loaded
    rej = (spark.read.options(header=True, escape='"', multiLine=True)
           .csv(store.path("rejects", "quality")))
    rows = {r["Facility Name"]: r for r in rej.collect()}
    assert set(rows) == {"Gamma", "Delta", "Alpha Again"}
    assert rows["Delta"]["reject_reason"] == "bad_boolean"
    (batch,) = os.listdir(os.path.join(folder, "warehouse", "rejects", "quality"))
    assert os.path.isdir(os.path.join(folder, "warehouse", "rejects", "quality",
                                      batch, "feed_file=quality.csv"))
