"""Late reports and corrections. All hospitals and figures are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from bedwatch.plans import revisions
from bedwatch.plans.loads import weekly_outcomes
from bedwatch.schemas import COVID, MEASURES, WEEKLY_FEED_COLUMNS

WEEK, NEXT = dt.date(2022, 9, 2), dt.date(2022, 9, 9)


def feed(spark, rows):
    """Raw lines from (file, line, arrival in UTC, hospital, week, COVID beds)."""
    names = [c for c in WEEKLY_FEED_COLUMNS if c not in ("hospital_pk", "collection_week", COVID)]
    table = spark.createDataFrame(
        rows, f"feed_file string, line_no bigint, arrived string, hospital_pk string, collection_week string, {COVID} string")
    return table.selectExpr("feed_file", "line_no", "to_timestamp(arrived || '+00:00') received_at", "hospital_pk",
                            "collection_week", COVID, *(f"cast(null as string) {c}" for c in names))


def stored(spark, rows):
    table = spark.createDataFrame(rows, f"hospital_pk string, collection_week date, {COVID} string")
    return table.selectExpr("hospital_pk", "collection_week", *(
        f"cast({COVID if m == COVID else 'null'} as decimal(18,6)) {m}" for m in MEASURES))


def test_delays_count_accepted_lines_by_utc_day(spark):
    lines = feed(spark, [
        ("a.csv", 1, "2022-09-08 23:59:00", "H1", "2022-09-02", "5"),   # 6 days
        ("b.csv", 1, "2022-09-09 00:00:00", "H2", "2022-09-02", "NA"),  # 7 days
        ("b.csv", 2, "2022-09-09 00:00:00", "H1", "2022-09-02", "9"),   # known already
        ("b.csv", 3, "2022-09-09 00:00:00", "H3", "2022-09-02", "2"),
        ("a.csv", 2, "2022-09-08 23:59:00", "H1", "2022-09-09", "NA")])  # a day early
    found = revisions.reporting_delays(weekly_outcomes(lines, None)).collect()
    assert sorted(map(tuple, found)) == [
        (WEEK, 0, 1, 1, D("5.000000"), 1 / 3), (WEEK, 1, 2, 3, D("7.000000"), 1.0),
        (NEXT, -1, 1, 1, None, 1.0)]


def test_newest_valid_version_counts(spark):
    first = feed(spark, [
        ("a.csv", 1, "2022-09-10 08:00:00", "H1", "2022-09-02", "5"),
        ("a.csv", 2, "2022-09-10 08:00:00", "H1", "2022-09-02", "5"),
        ("a.csv", 3, "2022-09-10 08:00:00", "H2", "2022-09-02", "3"),
        ("a.csv", 4, "2022-09-10 08:00:00", "H4", "2022-09-02", "-7")])  # breaks a rule
    again = feed(spark, [
        ("a-resend.csv", 1, "2022-10-10 08:00:00", "H1", "2022-09-02", "NA"),   # a null counts
        ("a-resend.csv", 2, "2022-10-10 08:00:00", "H2", "2022-09-02", "-4")])  # changes nothing
    old = stored(spark, [("H1", WEEK, "4"), ("H3", WEEK, "1")])
    found = revisions.newest_versions(old, first, again).select(
        "hospital_pk", COVID, "feed_file", "line_no", "versions").collect()
    assert sorted(map(tuple, found)) == [
        ("H1", None, "a-resend.csv", 1, 3), ("H2", D("3.000000"), "a.csv", 3, 1),
        ("H3", D("1.000000"), None, None, 1)]
