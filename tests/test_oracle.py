"""Each job against an independent DuckDB statement of the same rules."""

from __future__ import annotations

import pytest

from bedwatch import jobs
from bedwatch.plans import feeds, history, loads

from helpers import duck_rows, rows_of, same_rows

CASES = [
    (jobs.validate_weekly_rows, feeds.VALIDATE_WEEKLY_ROWS_SQL, False),
    (jobs.clean_weekly_feed, feeds.CLEAN_WEEKLY_FEED_SQL, False),
    (jobs.validate_quality_rows, feeds.VALIDATE_QUALITY_ROWS_SQL, False),
    (jobs.parse_feed_dates, feeds.PARSE_FEED_DATES_SQL, False),
    (jobs.file_arrival_order, feeds.FILE_ARRIVAL_ORDER_SQL, False),
    (jobs.stored_key_collisions, feeds.STORED_KEY_COLLISIONS_SQL, False),
    (jobs.first_valid_line_per_key, feeds.FIRST_VALID_LINE_PER_KEY_SQL, False),
    (jobs.duplicate_submissions, feeds.DUPLICATE_SUBMISSIONS_SQL, False),
    (jobs.facility_id_variants, feeds.FACILITY_ID_VARIANTS_SQL, False),
    (jobs.weekly_load_counts, loads.WEEKLY_LOAD_COUNTS_SQL, False),
    (jobs.quality_load_counts, loads.QUALITY_LOAD_COUNTS_SQL, False),
    (jobs.load_all_weekly_files, loads.LOAD_ALL_WEEKLY_FILES_SQL, False),
    (jobs.load_all_quality_files, loads.LOAD_ALL_QUALITY_FILES_SQL, False),
    (jobs.covid_by_state_week, history.COVID_BY_STATE_WEEK_SQL, False),
    (jobs.weekly_measure_totals, history.WEEKLY_MEASURE_TOTALS_SQL, False),
    (jobs.hospital_week_over_week, history.HOSPITAL_WEEK_OVER_WEEK_SQL, False),
    (jobs.state_increases_every_week, history.STATE_INCREASES_EVERY_WEEK_SQL, False),
    (jobs.hospital_changes_every_week, history.HOSPITAL_CHANGES_EVERY_WEEK_SQL, False),
    (jobs.hospital_reporting_gaps, history.HOSPITAL_REPORTING_GAPS_SQL, False),
    (jobs.rating_changes, history.RATING_CHANGES_SQL, False),
    (jobs.quality_snapshot_summary, history.QUALITY_SNAPSHOT_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, ordered, which):
    folder = f"{data_root}/{which}"
    got = rows_of(job(spark, folder))
    want = duck_rows(folder, sql)
    if ordered:
        assert got == want
    else:
        assert same_rows(got, want)
