"""Large feeds: lines are cleaned once and only shuffled where needed.

All hospitals, files and figures are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from bedwatch.operators.outcomes import file_arrival, with_load_order
from bedwatch.operators.rows import prepare_weekly_lines
from bedwatch.plans import feeds, loads, trace
from bedwatch.plans.store import HospitalStore, _of_same_dates
from bedwatch.schemas import COVID, MEASURES, WEEKLY_FEED_COLUMNS
from bedwatch.sources.csv_feed import read_weekly_csv
from bedwatch.streaming.files import FeedStream


def feed_of(spark, rows):
    """``rows``: file, line number, hospital, week, figure of every measure."""
    data = [(f, n, dt.datetime(2022, 10, 5), pk, week, "PA", "N", "A", "C", "16501", "42049", None, *[x] * len(MEASURES), "x")
            for f, n, pk, week, x in rows]
    return spark.createDataFrame(data, "feed_file string, line_no long, received_at timestamp, " + ", ".join(
        f"{c} string" for c in (*WEEKLY_FEED_COLUMNS, "unused")))


@pytest.fixture()
def no_small_tables(spark):
    """Spark takes no table for small unless it's told so."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def landed(spark, tmp_path, files=20):
    feed = feed_of(spark, [(f"f{i:02d}.csv", 1, f"{i:06d}", "2022-09-30", "5") for i in range(files)])
    path = str(tmp_path / "landing")
    feed.repartition("feed_file").write.partitionBy("feed_file").parquet(path)
    return path, feed.schema


def test_many_small_files_are_one_batch(spark, tmp_path):
    path, schema = landed(spark, tmp_path)
    for name, size, batches in (("one", {}, 1), ("each", {"bytes_per_batch": 1}, 3)):
        path, schema = (path, schema) if name == "one" else landed(spark, tmp_path / name, 3)
        store = HospitalStore(spark, str(tmp_path / name / "store"))
        FeedStream(spark, store, "weekly", path, schema, **size).run()
        assert store.loads().select("batch").distinct().count() == batches
        assert store.outcomes("weekly").where("reject_reason is null").count() == store.loads().count()


def test_a_stream_reads_the_columns_that_a_load_uses(spark, tmp_path):
    seen = []

    class Columns(HospitalStore):
        def load_feeds(self, weekly_feed, **_):
            seen.extend(weekly_feed.columns)

    path, schema = landed(spark, tmp_path, 1)
    FeedStream(spark, Columns(spark, str(tmp_path / "store")), "weekly", path, schema).run()
    assert sorted(seen) == sorted(["feed_file", "line_no", "received_at", *WEEKLY_FEED_COLUMNS])


def test_lines_are_not_shuffled_by_file(spark, no_small_tables):
    feed = feed_of(spark, [("a.csv", 1, "010001", "2022-09-30", "5")])
    assert "SortMergeJoin" not in plan_of(with_load_order(feed, file_arrival(feed)))


def test_finding_the_dates_of_a_load_parses_each_once(spark, monkeypatch):
    feed = feed_of(spark, [("a.csv", 1, "010001", "2022-09-30", "5"), ("a.csv", 2, "010001", "no date", "5")])
    stored = spark.createDataFrame([("x", dt.date(2022, 9, 30)), ("y", dt.date(2022, 9, 23))], "pk string, collection_week date")
    plans, collect = [], type(feed).collect
    monkeypatch.setattr(type(feed), "collect", lambda df: plans.append(plan_of(df)) or collect(df))
    found = _of_same_dates(stored, prepare_weekly_lines(feed), "collection_week")
    assert [r.pk for r in found.collect()] == ["x"]
    assert "Filter" not in plans[0]


def test_resent_lines_cancel_one_to_one(spark, no_small_tables):
    week = "2022-09-30"
    feed = feed_of(spark, [("a.csv", 1, "1", week, "5"), ("a.csv", 2, "1", week, "5"), ("a.csv", 3, "2", week, "6"),
                           ("a.csv", 4, "3", week, "7"), ("other.csv", 1, "1", week, "5")])
    resends = feed_of(spark, [("a-resend.csv", 1, "2", week, "60"), ("a-resend.csv", 2, "1", week, "5"),
                              ("a-resend.csv", 3, None, week, "1"), ("b-resend.csv", 1, "9", week, "1")])
    found = trace.resend_diff(feed, resends)
    assert "SortMergeJoin" not in plan_of(found)
    rows = {(r.feed_file, r.old_line_no, r.new_line_no, r.change, r.hospital_pk) for r in found.collect()}
    assert rows == {("a-resend.csv", 2, None, "removed", "1"), ("a-resend.csv", 3, 1, "changed", "2"),
                    ("a-resend.csv", 4, None, "removed", "3"), ("a-resend.csv", None, 3, "added", None),
                    ("b-resend.csv", None, 1, "added", "9")}


def test_kept_lines_are_cleaned_once(spark, tmp_path):
    feed = feed_of(spark, [("a.csv", 1, "010001", "2022-09-30", "5"), ("a.csv", 2, "010001", "2022-09-30", "6")])
    stored = spark.createDataFrame([("x", dt.date(2021, 1, 1))], "hospital_pk string, collection_week date")

    def keep(rows):
        rows.write.parquet(str(tmp_path / "kept"))
        return spark.read.parquet(str(tmp_path / "kept"))

    found = loads.kept_weekly_outcomes(feed, stored, ["received_at", COVID], keep)
    assert "RLIKE" not in plan_of(found)
    assert {(int(r[COVID]), r.reject_reason) for r in found.collect()} == {(5, None), (6, "duplicate_in_batch")}


def test_csv_lines_are_not_shuffled_by_file(spark, tmp_path, no_small_tables):
    (tmp_path / "a.csv").write_text(",".join(WEEKLY_FEED_COLUMNS) + "\n")
    assert "SortMergeJoin" not in plan_of(read_weekly_csv(spark, str(tmp_path / "a.csv")))


def test_collisions_check_rules_once(spark):
    feed = feed_of(spark, [("a.csv", 1, "1", "2022-09-30", "5"), ("a.csv", 2, "1", "2022-09-30", "-5"),
                           ("a.csv", 3, "2", "2022-09-30", "5"), ("a.csv", 4, None, "2022-09-30", "5")])
    stored = spark.createDataFrame([("1", dt.date(2022, 9, 30))] * 2, "hospital_pk string, collection_week date")
    found = feeds.stored_key_collisions(feed, stored)
    filters = [line for line in plan_of(found).splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
    assert [r.line_no for r in found.collect()] == [1]
