"""Hospitals under several spellings of their id. All are made up."""

from __future__ import annotations

import datetime as dt

from bedwatch.plans.hospital_ids import merged_hospitals, unify_ids
from bedwatch.sources.tables import Warehouse

A, B = dt.date(2022, 1, 7), dt.date(2022, 1, 14)


def tables(spark):
    info = [("010045", "right"), ("10045", "short"), (" 10045", "spaced"), ("77", "only short"), ("7 ", "a"),
            ("7", "b"), ("0000077x", "long"), ("05Z001", "letters"), ("05z001", "small letters")]
    weekly = [("010045", A, 1), ("10045", A, 2), ("10045", B, 3), (" 10045", B, 4), ("77", A, 5), ("05Z001", A, 6)]
    quality = [("10045", A, 7), ("05z001", A, 8), ("7 ", A, 9), ("7", A, 10)]
    return Warehouse(spark.createDataFrame(info, "hospital_pk string, hospital_name string"),
                     spark.createDataFrame(weekly, "hospital_pk string, collection_week date, beds int"),
                     spark.createDataFrame(quality, "hospital_pk string, update_time date, rating int"))


def test_one_id_for_each_hospital(spark):
    before = tables(spark)
    after = unify_ids(before)
    assert sorted(map(tuple, after.info.collect())) == [
        ("000007", "b"), ("0000077x", "long"), ("000077", "only short"), ("010045", "right"), ("05Z001", "letters"),
        ("05z001", "small letters")]
    assert sorted(map(tuple, after.weekly.collect())) == [
        ("000077", A, 5), ("010045", A, 1), ("010045", B, 4), ("05Z001", A, 6)]
    assert sorted(map(tuple, after.quality.collect())) == [("000007", A, 10), ("010045", A, 7), ("05z001", A, 8)]
    assert sorted(map(tuple, merged_hospitals(before, after).collect())) == [
        ("000007", ["7", "7 "], 0, 1, 1), ("000077", ["77"], 1, 0, 0),
        ("010045", [" 10045", "010045", "10045"], 2, 1, 2)]


def test_second_run_changes_nothing(spark):
    once = unify_ids(tables(spark))
    twice = unify_ids(once)
    assert merged_hospitals(once, twice).collect() == []
    for name in ("info", "weekly", "quality"):
        assert sorted(map(tuple, getattr(once, name).collect())) == sorted(map(tuple, getattr(twice, name).collect()))
