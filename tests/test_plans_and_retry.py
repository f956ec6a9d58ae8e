"""Plan shape, whole-feed properties and restart behaviour."""

from __future__ import annotations

from pyspark.sql import functions as F

from bedwatch import jobs
from bedwatch.operators.outcomes import file_arrival
from bedwatch.plans import loads
from bedwatch.plans.store import HospitalStore
from bedwatch.sources.tables import Warehouse, capacity_feed

from helpers import rows_of, same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_push_filters(spark, sf001):
    for job in (jobs.report_state_increases, jobs.report_hospital_changes,
                jobs.report_bed_summary, jobs.report_covid_by_state):
        plan = _plan(job(spark, sf001, "2021-06-30"))
        assert "PythonEval" not in plan and "ArrowEval" not in plan
        assert "PushedFilters: [IsNotNull(collection_week)" in plan


def test_top_k_reports_use_take_ordered(spark, sf001):
    for job in (jobs.report_hospital_changes, jobs.report_bed_summary):
        df = job(spark, sf001, "2021-06-30")
        df.collect()
        assert "TakeOrderedAndProject" in _plan(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.report_records_per_week(spark, sf001, "2021-06-30")
    plan = _plan(df)
    assert "ReadSchema: struct<collection_week:date>" in plan


def test_outcomes_partition_the_feed(spark, sf001):
    feed = capacity_feed(spark, sf001)
    out = loads.weekly_outcomes(feed, Warehouse.read(spark, sf001).weekly)
    total = feed.count()
    assert out.count() == total
    acc = out.where(F.col("reject_reason").isNull())
    assert acc.select("hospital_pk", "collection_week").distinct().count() == acc.count()
    stored = Warehouse.read(spark, sf001).weekly.select("hospital_pk", "collection_week")
    assert acc.join(stored, ["hospital_pk", "collection_week"], "left_semi").count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    feed = capacity_feed(spark, sf001)
    stored = Warehouse.read(spark, sf001).weekly
    cols = ["feed_file", "line_no", "reject_reason"]
    a = rows_of(loads.weekly_outcomes(feed, stored).select(*cols))
    b = rows_of(loads.weekly_outcomes(feed.repartition(13, "hospital_pk"), stored).select(*cols))
    assert same_rows(a, b)


class _Stop(RuntimeError):
    pass


def test_interrupted_backfill_resumes_to_the_same_tables(spark, sf001, monkeypatch, tmp_path):
    feed = capacity_feed(spark, sf001)
    base = Warehouse.read(spark, sf001)

    clean = HospitalStore(spark, str(tmp_path / "clean"), base)
    clean.load_weekly(feed)

    broken = HospitalStore(spark, str(tmp_path / "broken"), base)
    arrival = file_arrival(feed)
    first_files = [r[0] for r in arrival.where("file_rank <= 20").select("feed_file").collect()]
    broken.load_weekly(feed.where(F.col("feed_file").isin(first_files)))

    def stop(*args, **kwargs):
        raise _Stop("stopped before commit")

    monkeypatch.setattr(HospitalStore, "_load_records", stop)
    try:
        broken.load_weekly(feed)
    except _Stop:
        pass
    monkeypatch.undo()
    broken.load_weekly(feed)

    for name in ("weekly", "quality", "info"):
        a = rows_of(getattr(clean.tables(), name))
        b = rows_of(getattr(broken.tables(), name))
        assert same_rows(a, b), name
