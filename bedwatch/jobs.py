"""Ready-to-run jobs: each takes a session and a table folder.

A table folder holds the stored tables (``hospital_info``, ``hospital_weekly``,
``hospital_quality``) and the raw feeds (``capacity_feed``, ``quality_feed``)
as Parquet datasets. Every job returns a lazy DataFrame; jobs that load data
first write a warehouse (see ``plans.store``) below the session's shared
folder and return what they wrote.

Dates: ``as_of`` is the report cutoff and ``today`` bounds quality snapshot
dates; both default to the current date.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bedwatch.operators.periods import as_date
from bedwatch.operators.periods import current_and_previous_week as _week_pair
from bedwatch.operators.topk import top_k_per_group
from bedwatch.plans import (
    audits, feeds, history, hospital_ids, loads, models, outlook, reports, revisions, trace, transfers)
from bedwatch.plans.dimension_history import change_history
from bedwatch.plans.store import HospitalStore
from bedwatch.schemas import COVID, DUPLICATE_EXISTING, DUPLICATE_IN_BATCH
from bedwatch.session import shared_dir
from bedwatch.sources.csv_feed import read_quality_csv, read_weekly_csv
from bedwatch.sources.tables import STORED_TABLES, Warehouse, capacity_feed, quality_feed, read_table


def _tables(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.read(spark, folder)


def _date(value) -> Column:
    return F.current_date() if value is None else as_date(value)


def new_store(spark: SparkSession, folder: str, name: str) -> HospitalStore:
    """A fresh warehouse below the shared folder, on top of the stored tables
    of ``folder``."""
    root = f"{shared_dir(spark)}/bedwatch/{name}-{uuid.uuid4().hex[:12]}"
    return HospitalStore(spark, root, _tables(spark, folder))


def _keeper(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes steps of a job below the shared folder and reads
    them back, for results that are used more than once."""
    root, numbers = f"{shared_dir(spark)}/bedwatch/{name}-{uuid.uuid4().hex[:12]}", count()

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{root}/step-{next(numbers)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return keep


# ------------------------------------------------------------------ reports
def report_records_per_week(spark, folder, as_of=None):
    return reports.records_per_week(_tables(spark, folder).weekly, _date(as_of))


def report_bed_summary(spark, folder, as_of=None):
    return reports.bed_summary(_tables(spark, folder).weekly, _date(as_of))


def report_bed_summary_display(spark, folder, as_of=None):
    return reports.bed_summary_display(_tables(spark, folder).weekly, _date(as_of))


def report_beds_by_rating(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return reports.beds_by_rating(t.weekly, t.quality, _date(as_of))


def report_beds_by_rating_as_of(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return reports.beds_by_rating_as_of(t.weekly, t.quality, _date(as_of))


def report_bed_use_trend(spark, folder, as_of=None):
    return reports.bed_use_trend(_tables(spark, folder).weekly, _date(as_of))


def report_covid_by_state(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return reports.covid_by_state(t.weekly, t.info, _date(as_of))


def report_state_increases(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return reports.state_increases(t.weekly, t.info, _date(as_of))


def report_hospital_changes(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return reports.hospital_changes(t.weekly, t.info, _date(as_of))


def report_bundle(spark, folder, as_of=None, out_dir=None):
    """Write the seven reports, each as its own dataset, and count them."""
    out_dir = out_dir or f"{shared_dir(spark)}/bedwatch/reports-{uuid.uuid4().hex[:12]}"
    return reports.write_report_bundle(spark, _tables(spark, folder), _date(as_of), out_dir)


def report_page_tables(spark, folder, as_of=None, out_dir=None):
    """Write the tables of the report page, each as its own dataset, and
    return their cells. The cutoff defaults to the latest stored week."""
    out_dir = out_dir or f"{shared_dir(spark)}/bedwatch/page-{uuid.uuid4().hex[:12]}"
    tables = _tables(spark, folder)
    cutoff = _latest_week(tables.weekly) if as_of is None else as_of
    written = []
    for number, table in enumerate(reports.page_tables(tables, _date(cutoff)), 1):
        table.write.parquet(f"{out_dir}/table-{number}")
        written.append(spark.read.schema(table.schema).parquet(f"{out_dir}/table-{number}"))
    return reports.page_cells(written)


def _latest_week(weekly: DataFrame):
    """The latest stored week (one value), the cutoff of some reports."""
    return weekly.agg(F.max("collection_week")).first()[0]


def bed_use_breakdown(spark, folder, as_of=None):
    """Beds in use by state, type and rating on every level; the cutoff
    defaults to the latest stored week."""
    t = _tables(spark, folder)
    return reports.bed_use_breakdown(t.weekly, t.quality, t.info, _date(as_of or _latest_week(t.weekly)))


def icu_transfer_options(spark, folder, as_of=None, k=3):
    """The nearest hospitals with a free ICU bed for each that has none; the
    cutoff defaults to the latest stored week."""
    t = _tables(spark, folder)
    return transfers.icu_transfer_options(t.weekly, t.info, _date(as_of or _latest_week(t.weekly)), k,
                                          _keeper(spark, "transfers"))


def current_and_previous_week(spark, folder, as_of=None):
    return _week_pair(_tables(spark, folder).weekly, _date(as_of))


# ------------------------------------------------------------------ history
def covid_by_state_week(spark, folder):
    t = _tables(spark, folder)
    return history.covid_by_state_week(t.weekly, t.info)


def icu_use_by_state_week(spark, folder):
    t = _tables(spark, folder)
    return history.icu_use_by_state_week(t.weekly, t.info)


def weekly_measure_totals(spark, folder):
    return history.weekly_measure_totals(_tables(spark, folder).weekly)


def measure_completeness_by_week(spark, folder):
    return history.measure_completeness_by_week(_tables(spark, folder).weekly)


def covid_by_county(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return history.covid_by_county(t.weekly, t.info, _date(as_of))


def hospital_week_over_week(spark, folder):
    return history.hospital_week_over_week(_tables(spark, folder).weekly)


def state_increases_every_week(spark, folder):
    t = _tables(spark, folder)
    return history.state_increases_every_week(t.weekly, t.info)


def hospital_changes_every_week(spark, folder):
    t = _tables(spark, folder)
    return history.hospital_changes_every_week(t.weekly, t.info)


def hospital_reporting_gaps(spark, folder):
    return history.hospital_reporting_gaps(_tables(spark, folder).weekly)


def hospital_activity_summary(spark, folder):
    t = _tables(spark, folder)
    return history.hospital_activity_summary(t.weekly, t.info)


def latest_rating_as_of(spark, folder, as_of=None):
    return history.latest_rating_as_of(_tables(spark, folder).quality, _date(as_of))


def rating_changes(spark, folder):
    return history.rating_changes(_tables(spark, folder).quality)


def beds_by_hospital_type(spark, folder, as_of=None):
    t = _tables(spark, folder)
    return history.beds_by_hospital_type(t.weekly, t.quality, _date(as_of))


def quality_snapshot_summary(spark, folder):
    return history.quality_snapshot_summary(_tables(spark, folder).quality)


def lasting_bed_use_shifts(spark, folder):
    """Weeks in which a hospital's COVID bed use moved to a lasting new level."""
    return outlook.lasting_shifts(_tables(spark, folder).weekly)


def approx_covid_quantiles_by_state(spark, folder):
    t = _tables(spark, folder)
    return history.approx_covid_quantiles_by_state(t.weekly, t.info)


# ------------------------------------------------------------------- audits
def count_hospitals(spark, folder):
    return audits.count_hospitals(_tables(spark, folder).info)


def orphan_fact_audit(spark, folder):
    t = _tables(spark, folder)
    return audits.orphan_fact_audit(t.weekly, t.quality, t.info)


def stored_constraint_audit(spark, folder):
    t = _tables(spark, folder)
    return audits.stored_constraint_audit(t.info, t.weekly, t.quality)


# -------------------------------------------------------------------- feeds
def clean_weekly_feed(spark, folder):
    return feeds.clean_weekly_feed(capacity_feed(spark, folder))


def clean_quality_feed(spark, folder):
    return feeds.clean_quality_feed(quality_feed(spark, folder))


def validate_weekly_rows(spark, folder):
    return feeds.validate_weekly_rows(capacity_feed(spark, folder))


def validate_quality_rows(spark, folder, today=None):
    return feeds.validate_quality_rows(quality_feed(spark, folder), _date(today))


def parse_geocoded_points(spark, folder):
    return feeds.parse_geocoded_points(capacity_feed(spark, folder))


def parse_feed_dates(spark, folder):
    return feeds.parse_feed_dates(capacity_feed(spark, folder), quality_feed(spark, folder))


def feed_column_profile(spark, folder):
    return feeds.feed_column_profile(capacity_feed(spark, folder))


def file_arrival_order(spark, folder):
    return feeds.file_arrival_order(capacity_feed(spark, folder))


def first_valid_line_per_key(spark, folder):
    return feeds.first_valid_line_per_key(capacity_feed(spark, folder))


def duplicate_submissions(spark, folder):
    return feeds.duplicate_submissions(capacity_feed(spark, folder))


def stored_key_collisions(spark, folder):
    return feeds.stored_key_collisions(capacity_feed(spark, folder),
                                       _tables(spark, folder).weekly)


def facility_id_variants(spark, folder):
    return feeds.facility_id_variants(quality_feed(spark, folder), _tables(spark, folder).info)


def approx_distinct_hospitals_per_week(spark, folder):
    return feeds.approx_distinct_hospitals_per_week(capacity_feed(spark, folder))


# ---------------------------------------------------- outcomes, no writes
def _weekly_outcomes(spark, folder):
    return loads.weekly_outcomes(capacity_feed(spark, folder), _tables(spark, folder).weekly)


def _quality_outcomes(spark, folder, today=None):
    return loads.quality_outcomes(quality_feed(spark, folder), _tables(spark, folder).quality,
                                  _date(today))


def weekly_load_counts(spark, folder):
    t = _tables(spark, folder)
    return loads.weekly_load_counts(capacity_feed(spark, folder), t.weekly, t.info)


def quality_load_counts(spark, folder, today=None):
    t = _tables(spark, folder)
    return loads.quality_load_counts(quality_feed(spark, folder), t.quality, t.info, _date(today))


def reject_reason_summary(spark, folder, today=None):
    parts = [_weekly_outcomes(spark, folder).withColumn("feed", F.lit("weekly")),
             _quality_outcomes(spark, folder, today).withColumn("feed", F.lit("quality"))]
    lines = parts[0].select("feed", "feed_file", "reject_reason").unionByName(
        parts[1].select("feed", "feed_file", "reject_reason"))
    return (lines.groupBy("feed", F.coalesce("reject_reason", F.lit("accepted")).alias("reject_reason"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("feed_file").alias("files")))


def upsert_dimension_from_weekly(spark, folder, feed_file=None):
    feed = capacity_feed(spark, folder)
    feed_file = feed_file or loads.first_arrived_file(feed)
    t = _tables(spark, folder)
    out = loads.weekly_outcomes(loads.one_file(feed, feed_file), t.weekly)
    return loads.dimension_after(t.info, loads.weekly_dimension_rows(out))


def upsert_dimension_from_quality(spark, folder, feed_file=None, today=None):
    feed = quality_feed(spark, folder)
    feed_file = feed_file or loads.first_arrived_file(feed)
    t = _tables(spark, folder)
    out = loads.quality_outcomes(loads.one_file(feed, feed_file), t.quality, _date(today))
    return loads.dimension_after(t.info, loads.quality_dimension_rows(out))


def dimension_change_history(spark, folder, today=None):
    """Every version of each hospital's five attributes across the backfill."""
    cap, qual = capacity_feed(spark, folder), quality_feed(spark, folder)
    t = _tables(spark, folder)
    files = loads.joint_file_arrival(cap, qual)
    w = loads.weekly_outcomes(cap, t.weekly)
    q = loads.quality_outcomes(qual, t.quality, _date(today))
    return change_history(t.info, [w, q], files)


def sample_rejects_for_review(spark, folder, k=100, seed=0):
    """A uniform sample of ``k`` rejected weekly lines per reason.

    Every line gets a pseudo-random priority from a hash of the seed and its
    identity; the ``k`` smallest per reason are an unbiased sample without
    replacement, the same for the same seed, and the ranking never gathers a
    whole reason in one task (see ``top_k_per_group``).
    """
    out = _weekly_outcomes(spark, folder).where(F.col("reject_reason").isNotNull())
    prio = F.xxhash64(F.lit(seed), "feed_file", "line_no")
    ranked = top_k_per_group(out.withColumn("_p", prio), ["reject_reason"],
                             [F.col("_p"), F.col("feed_file"), F.col("line_no")], k,
                             spread_by="line_no")
    raw = capacity_feed(spark, folder).select("feed_file", "line_no", "hospital_pk", "collection_week")
    return (ranked.select("reject_reason", "feed_file", "line_no").join(raw, ["feed_file", "line_no"])
            .select("reject_reason", "feed_file", "line_no", "hospital_pk", "collection_week"))


def hospital_load_history(spark, folder, today=None):
    """Per hospital and file: the lines that were accepted and rejected."""
    return trace.hospital_load_history({"weekly": _weekly_outcomes(spark, folder),
                                        "quality": _quality_outcomes(spark, folder, today)})


def weekly_feed_resend_diff(spark, folder):
    """Per re-sent weekly file: the lines that differ from the original."""
    return trace.resend_diff(capacity_feed(spark, folder), read_table(spark, folder, "capacity_resends"))


def reporting_delay_triangle(spark, folder):
    """How complete each week's figures were after each delay of reports."""
    return revisions.reporting_delays(_weekly_outcomes(spark, folder))


def estimate_final_week_totals(spark, folder, as_of=None):
    """What recent weeks will show once all late reports are in; the cutoff
    defaults to the last day on which a file arrived."""
    last = as_of or capacity_feed(spark, folder).agg(F.max(outlook.arrival_day())).first()[0]
    weekly, keep = _tables(spark, folder).weekly, _keeper(spark, "late-reports")
    outcomes = loads.kept_weekly_outcomes(capacity_feed(spark, folder), weekly, ["received_at", COVID], keep)
    return outlook.estimate_final_totals(outcomes, weekly, _date(last), keep)


def apply_late_corrections(spark, folder):
    """Write a weekly history in which the newest valid version of each
    hospital week counts, below the shared folder; return what was written."""
    corrected = revisions.newest_versions(
        _tables(spark, folder).weekly, capacity_feed(spark, folder), read_table(spark, folder, "capacity_resends"))
    path = f"{shared_dir(spark)}/bedwatch/corrected-{uuid.uuid4().hex[:12]}/hospital_weekly"
    corrected.write.parquet(path)
    return spark.read.schema(corrected.schema).parquet(path)


def retract_weekly_file(spark, folder, feed_file=None):
    """Write the warehouse as it would be had one weekly file never arrived,
    with the lines that were rejected only because of it. Returns the hospital
    weeks that change. The file defaults to the first one that was sent again.
    """
    feed = capacity_feed(spark, folder)
    feed_file = feed_file or revisions.first_resent_file(feed)
    new_store(spark, folder, "retraction").load_weekly(feed.where(~F.col("feed_file").eqNullSafe(F.lit(feed_file))))
    return revisions.retracted_keys(feed, _tables(spark, folder).weekly, feed_file)


def hospital_week_panel(spark, folder):
    """Every stored hospital week with attributes, rating and week before."""
    t = _tables(spark, folder)
    return trace.hospital_week_panel(t.weekly, t.info, t.quality)


def dedupe_hot_key_versions(spark, folder, key="05Z001"):
    """For one hospital key: per week, the accepted line and how many other
    valid lines it displaced."""
    out = _weekly_outcomes(spark, folder).where(F.col("hospital_pk") == F.lit(key))
    valid = out.where(F.col("reject_reason").isNull() | F.col("reject_reason").isin(
        DUPLICATE_EXISTING, DUPLICATE_IN_BATCH))
    is_acc = F.col("reject_reason").isNull()
    per_week = valid.groupBy("collection_week").agg(
        F.max_by(F.when(is_acc, F.struct("feed_file", "line_no")), is_acc.cast("int")).alias("a"),
        F.count(F.lit(1)).alias("n"), F.count_if(is_acc).alias("k"))
    return per_week.select("collection_week", F.col("a.feed_file").alias("accepted_file"),
                           F.col("a.line_no").alias("accepted_line_no"),
                           (F.col("n") - F.col("k")).alias("displaced"))


# -------------------------------------------------------- loads with writes
def load_weekly_file(spark, folder, feed_file=None):
    """Load one weekly file into a fresh warehouse; its line outcomes."""
    feed = capacity_feed(spark, folder)
    feed_file = feed_file or loads.first_arrived_file(feed)
    store = new_store(spark, folder, "load-weekly-file")
    store.load_weekly(loads.one_file(feed, feed_file))
    return loads.outcome_columns(store.outcomes("weekly"), "collection_week")


def load_quality_file(spark, folder, feed_file=None, today=None):
    """Load one quality file into a fresh warehouse; its line outcomes."""
    feed = quality_feed(spark, folder)
    feed_file = feed_file or loads.first_arrived_file(feed)
    store = new_store(spark, folder, "load-quality-file")
    store.load_quality(loads.one_file(feed, feed_file), _date(today))
    return loads.outcome_columns(store.outcomes("quality"), "update_time")


def load_all_weekly_files(spark, folder):
    """Backfill every weekly file in arrival order; every line's outcome."""
    store = new_store(spark, folder, "backfill-weekly")
    store.load_weekly(capacity_feed(spark, folder))
    return loads.outcome_columns(store.outcomes("weekly"), "collection_week")


def load_all_quality_files(spark, folder, today=None):
    """Backfill every quality file in arrival order; every line's outcome."""
    store = new_store(spark, folder, "backfill-quality")
    store.load_quality(quality_feed(spark, folder), _date(today))
    return loads.outcome_columns(store.outcomes("quality"), "update_time")


def load_both_feeds(spark, folder, today=None):
    """Load both feeds interleaved by arrival; the final dimension."""
    store = new_store(spark, folder, "backfill-both")
    store.load_feeds(capacity_feed(spark, folder), quality_feed(spark, folder), _date(today))
    return store.dimension()


def unify_hospital_ids(spark, folder, today=None):
    """Load both feeds, then write the three tables with each hospital under one
    id; the hospitals that were split over several spellings."""
    store = new_store(spark, folder, "unified-ids")
    store.load_feeds(capacity_feed(spark, folder), quality_feed(spark, folder), _date(today))
    before = store.tables()
    return hospital_ids.merged_hospitals(before, _written(spark, hospital_ids.unify_ids(before), store.path("unified")))


def _written(spark, tables: Warehouse, path: str) -> Warehouse:
    for name, table in zip(STORED_TABLES, (tables.info, tables.weekly, tables.quality), strict=True):
        table.write.parquet(f"{path}/{name}.parquet")
    return Warehouse.read(spark, path)


def load_then_report(spark, folder, as_of=None, today=None):
    """Load all arrived files, write the seven reports, return the state
    increases report computed on the loaded tables."""
    store = new_store(spark, folder, "weekly-run")
    store.load_feeds(capacity_feed(spark, folder), quality_feed(spark, folder), _date(today))
    tables = store.tables()
    reports.write_report_bundle(spark, tables, _date(as_of), store.path("reports"))
    return reports.state_increases(tables.weekly, tables.info, _date(as_of))


def weekly_rejects_file(spark, folder):
    """Backfill the weekly feed; the rejected lines as written to CSV."""
    store = new_store(spark, folder, "weekly-rejects")
    store.load_weekly(capacity_feed(spark, folder))
    return store.rejects("weekly")


def quality_rejects_file(spark, folder, today=None):
    """Backfill the quality feed; the rejected lines as written to CSV."""
    store = new_store(spark, folder, "quality-rejects")
    store.load_quality(quality_feed(spark, folder), _date(today))
    return store.rejects("quality")


def load_weekly_csv(spark, warehouse, paths, base=None):
    """Load weekly CSV files by path into the warehouse folder ``warehouse``,
    which later calls find again; the record of each file.

    ``base`` is the table folder that the warehouse starts from, if any; name
    it in every call.
    """
    store = HospitalStore(spark, warehouse, base and _tables(spark, base))
    return store.load_weekly(read_weekly_csv(spark, paths))


def load_quality_csv(spark, warehouse, snapshot_dates, base=None, today=None):
    """Load quality CSV files into a kept warehouse, as ``load_weekly_csv``
    does. ``snapshot_dates`` maps each path to its date as typed."""
    store = HospitalStore(spark, warehouse, base and _tables(spark, base))
    files = [read_quality_csv(spark, path, date) for path, date in snapshot_dates.items()]
    return store.load_quality(reduce(DataFrame.unionByName, files), _date(today))


# ------------------------------------------------------------------- models
def forecast_state_covid_next_week(spark, folder):
    """Next week's COVID beds in use per state, by a backtested method."""
    series = covid_by_state_week(spark, folder)
    return models.forecast_next_week(series, "state", "collection_week", "total_covid")


def impute_quality_rating(spark, folder):
    """Predicted ratings for hospitals whose latest rating is missing."""
    return models.impute_quality_rating(_tables(spark, folder).quality)


def flag_anomalous_hospital_weeks(spark, folder):
    """Hospital weeks whose measures look implausible for that hospital."""
    return models.flag_anomalous_hospital_weeks(_tables(spark, folder).weekly)
