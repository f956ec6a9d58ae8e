"""What the warehouse keeps when files arrive late, twice or under old names.

Every hospital and value below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bedwatch import jobs
from bedwatch.plans.store import HospitalStore
from bedwatch.schemas import MEASURES, QUALITY_CSV_HEADERS, WEEKLY_FEED_COLUMNS
from bedwatch.sources.csv_feed import read_weekly_csv
from bedwatch.sources.tables import Warehouse, capacity_feed
from bedwatch.streaming.files import rejects_by_day_partials

HEADER = ",".join(WEEKLY_FEED_COLUMNS)


def weekly_feed(spark, *lines):
    """Lines given as file, line number, arrival day, hospital, week, name."""
    rows = [(f, n, dt.datetime(2022, 10, day), pk, week, "PA", name, " 1 A St ", "Erie", "16501", "42049", None,
             *["5"] * len(MEASURES)) for f, n, day, pk, week, name in lines]
    schema = "feed_file string, line_no long, received_at timestamp, " + ", ".join(
        f"{c} string" for c in WEEKLY_FEED_COLUMNS)
    return spark.createDataFrame(rows, schema)


def reasons(store):
    return {(r.feed_file, r.received_at.day, r.line_no): r.reject_reason for r in store.outcomes("weekly").collect()}


def test_late_files_and_known_names(spark, tmp_path):
    store = HospitalStore(spark, str(tmp_path / "store"))
    first = weekly_feed(spark, ("a.csv", 1, 5, "010001", "2022-09-30", "Alpha"))
    store.load_weekly(first)
    older = weekly_feed(spark, ("x.csv", 1, 2, "010001", "2022-09-30", "Older"),
                        ("x.csv", 2, 2, "010001", "2022-09-23", "Alpha Late"))
    counts = store.load_weekly(first.unionByName(older)).collect()
    assert len(counts) == 2
    assert reasons(store) == {("a.csv", 5, 1): None, ("x.csv", 2, 1): "duplicate_existing", ("x.csv", 2, 2): None}
    assert store.tables().weekly.count() == 2
    assert store.dimension().first().hospital_name == "Alpha Late"

    again = weekly_feed(spark, ("a.csv", 1, 9, "010002", "2022-09-30", "Beta"))
    store.load_weekly(again)
    assert store.tables().weekly.count() == 3
    batches = len(os.listdir(tmp_path / "store" / "loads"))
    store.load_weekly(again)
    assert len(os.listdir(tmp_path / "store" / "loads")) == batches


def test_rejected_texts_are_kept_exactly(spark, tmp_path):
    store = HospitalStore(spark, str(tmp_path / "store"))
    store.load_weekly(weekly_feed(spark, ("a.csv", 1, 5, None, "2022-09-30", 'Alpha "A", x')))
    (row,) = store.rejects("weekly").collect()
    assert (row.address, row.hospital_name, row.hospital_pk, row.reject_reason) == (
        " 1 A St ", 'Alpha "A", x', None, "null_key")


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    path = tmp_path / "weekly.csv"
    path.write_text(HEADER + "\n" + "".join(f"{i:06d}" + "," * (len(WEEKLY_FEED_COLUMNS) - 1) + "\n"
                                            for i in range(1, 3001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        split = read_weekly_csv(spark, str(path), multiline=False)
        assert split.select(F.spark_partition_id()).distinct().count() > 1
        assert {(r.line_no, r.hospital_pk) for r in split.collect()} == {(i, f"{i:06d}") for i in range(1, 3001)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_files_of_two_calls_end_up_in_one_warehouse(spark, tmp_path):
    for name, pk in (("a.csv", "010001"), ("b.csv", "010002")):
        (tmp_path / name).write_text(f"{HEADER}\n{pk},2022-09-30,PA,N,A,C,16501,42049,," + ",".join("12345678") + "\n")
        jobs.load_weekly_csv(spark, str(tmp_path / "kept"), [str(tmp_path / name)])
    quality = tmp_path / "q.csv"
    quality.write_text(",".join(QUALITY_CSV_HEADERS) + "\n010002,N,A,C,PA,16501,Acute,Private,Yes,4\n")
    (counts,) = jobs.load_quality_csv(spark, str(tmp_path / "kept"), {str(quality): "2022-10-01"}).collect()
    assert (counts.accepted, counts.new_hospitals) == (1, 0)
    tables = HospitalStore(spark, str(tmp_path / "kept")).tables()
    assert (tables.weekly.count(), tables.quality.count(), tables.info.count()) == (2, 1, 2)


def test_arrival_days_are_utc(spark):
    lines = spark.sql("select timestamp'2022-10-05 23:30:00Z' received_at, 'bad_date' reject_reason")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rejects_by_day_partials(lines).first().arrival_day == dt.date(2022, 10, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_week_panel_and_load_history_lose_nothing(spark, sf001):
    panel, weekly = jobs.hospital_week_panel(spark, sf001), Warehouse.read(spark, sf001).weekly
    assert panel.count() == weekly.count()
    assert panel.where("update_time > collection_week or previous_week >= collection_week").count() == 0
    lines = jobs.hospital_load_history(spark, sf001).where("feed = 'weekly'").agg(
        F.sum(F.size("accepted_lines") + F.size("rejected_lines"))).first()[0]
    assert lines == capacity_feed(spark, sf001).count()
