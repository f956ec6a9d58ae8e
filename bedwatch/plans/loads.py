"""Load outcomes, dimension upserts and load counters for both feeds.

These are the pure, lazy halves of the loaders: given feed lines and the
stored tables, they say what every line's outcome is, what the dimension
becomes and what each load reports. ``bedwatch.plans.store`` writes them.

All files of a feed are judged in one plan. Files load in order of arrival
time, then file name; a file's stored keys include everything accepted by the
files before it. Because only the first valid line of a key in load order can
be accepted, this needs no loop over files (see ``operators.outcomes``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from bedwatch.operators.dimension import dimension_rows, upsert_dimension
from bedwatch.operators.outcomes import (
    assign_outcomes, file_arrival, file_of, key_outcomes, with_load_order)
from bedwatch.operators.rows import prepare_quality_lines, prepare_weekly_lines
from bedwatch.plans.feeds import QUALITY_LINES_SQL, WEEKLY_LINES_SQL

WEEKLY_KEYS = ("hospital_pk", "collection_week")
QUALITY_KEYS = ("hospital_pk", "update_time")


def weekly_outcomes(feed: DataFrame, stored_weekly: DataFrame | None) -> DataFrame:
    """Every weekly line, cleaned and typed, with ``reject_reason``."""
    lines = with_load_order(prepare_weekly_lines(feed), file_arrival(feed))
    return assign_outcomes(lines, WEEKLY_KEYS, stored_weekly)


def kept_weekly_outcomes(feed: DataFrame, stored_weekly: DataFrame, columns: Sequence[str],
                         keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``weekly_outcomes`` with few ``columns`` besides the keys. Judging reads
    the lines twice; ``keep`` stores them in between, so they are cleaned once."""
    lines = with_load_order(prepare_weekly_lines(feed), file_arrival(feed))
    return assign_outcomes(keep(lines.select(*WEEKLY_KEYS, *columns, "row_reason", "load_ord")), WEEKLY_KEYS, stored_weekly)


def quality_outcomes(feed: DataFrame, stored_quality: DataFrame | None,
                     today: Column | None = None) -> DataFrame:
    """Every quality line, cleaned and typed, with ``reject_reason``."""
    lines = with_load_order(prepare_quality_lines(feed, today), file_arrival(feed))
    return assign_outcomes(lines, QUALITY_KEYS, stored_quality)


def one_file(feed: DataFrame, feed_file: str) -> DataFrame:
    return feed.where(F.col("feed_file") == F.lit(feed_file))


def first_arrived_file(feed: DataFrame) -> str:
    """Name of the first file in arrival order (one value to the driver)."""
    row = feed.agg(F.min(F.struct("received_at", "feed_file")).alias("f")).first()
    return row["f"]["feed_file"]


def accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reject_reason").isNull())


def _reordered(outcomes: DataFrame, files: DataFrame | None) -> DataFrame:
    rows = accepted(outcomes)
    if files is not None:
        rows = with_load_order(rows.drop("file_rank", "load_ord"), files)
    return rows


def weekly_dimension_rows(outcomes: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Dimension rows of accepted weekly lines. ``files`` (see
    ``joint_file_arrival``) re-ranks them against another feed's files."""
    return dimension_rows(_reordered(outcomes, files), F.col("load_ord"), location=True)


def quality_dimension_rows(outcomes: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Dimension rows of accepted quality lines; they carry no location."""
    return dimension_rows(_reordered(outcomes, files), F.col("load_ord"), location=False)


def joint_file_arrival(*feeds: DataFrame) -> DataFrame:
    """Arrival ranks over the files of several feeds, interleaved by time."""
    files = feeds[0].select("feed_file", "received_at")
    for more in feeds[1:]:
        files = files.unionByName(more.select("feed_file", "received_at"))
    return file_arrival(files)


def dimension_after(info: DataFrame, *dimension_row_sets: DataFrame) -> DataFrame:
    """The dimension after all accepted rows of the given feeds, applied in
    load order across feeds."""
    rows = dimension_row_sets[0]
    for more in dimension_row_sets[1:]:
        rows = rows.unionByName(more)
    return upsert_dimension(info, rows)


def _load_counts(lines: DataFrame, files: DataFrame, keys: tuple[str, ...], stored: DataFrame,
                 info: DataFrame) -> DataFrame:
    """Per file: accepted lines, rejected lines and new hospitals.

    The accepted lines are the first valid ones of keys that weren't stored, so
    the result of each key tells them all, and the lines are never joined. A
    hospital is new in the file of its first accepted line, unless ``info`` has
    it. The window runs over one row for each hospital and file.
    """
    accepted_keys = key_outcomes(lines, keys, stored).where(~F.col("stored"))
    pairs = accepted_keys.groupBy("hospital_pk", file_of(F.col("first_ord")).alias("file_rank")).agg(
        F.count(F.lit(1)).alias("n"))
    known = info.select("hospital_pk", F.lit(True).alias("known"))
    first_file = F.min("file_rank").over(Window.partitionBy("hospital_pk"))
    counts = (pairs.withColumn("first", F.col("file_rank") == first_file).join(known, "hospital_pk", "left")
              .groupBy("file_rank").agg(F.sum("n").alias("accepted"),
                                        F.count_if(F.col("first") & F.col("known").isNull()).alias("new_hospitals")))
    accepted_lines, new = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("accepted", "new_hospitals"))
    return (files.withColumn("file_rank", F.col("file_rank").cast("bigint")).join(counts, "file_rank", "left")
            .select("feed_file", accepted_lines.alias("accepted"),
                    (F.col("lines") - accepted_lines).alias("rejected"), new.alias("new_hospitals")))


def weekly_load_counts(feed: DataFrame, stored_weekly: DataFrame, info: DataFrame) -> DataFrame:
    """Accepted lines, rejected lines and new hospitals of each weekly file."""
    files = file_arrival(feed)
    lines = with_load_order(prepare_weekly_lines(feed), files)
    return _load_counts(lines, files, WEEKLY_KEYS, stored_weekly, info)


def quality_load_counts(feed: DataFrame, stored_quality: DataFrame, info: DataFrame,
                        today: Column | None = None) -> DataFrame:
    """Accepted lines, rejected lines and new hospitals of each quality file."""
    files = file_arrival(feed)
    lines = with_load_order(prepare_quality_lines(feed, today), files)
    return _load_counts(lines, files, QUALITY_KEYS, stored_quality, info)


def outcome_columns(outcomes: DataFrame, week_col: str) -> DataFrame:
    """The per-line outcome columns every load query returns."""
    return outcomes.select("feed_file", "line_no", "hospital_pk", week_col, "reject_reason")


# --------------------------------------------------------------------------
# DuckDB restatements used by the tests: the sequential semantics written as
# "first valid line per key in load order".


WEEKLY_OUTCOMES_SQL = (
    WEEKLY_LINES_SQL + ", v AS (SELECT feed_file, line_no, "
    "row_number() OVER (PARTITION BY hospital_pk, week ORDER BY received_at, feed_file, line_no) AS rn, "
    "first_value(feed_file) OVER (PARTITION BY hospital_pk, week ORDER BY received_at, feed_file, line_no) "
    "AS first_file, EXISTS (SELECT 1 FROM hospital_weekly w WHERE w.hospital_pk = lines.hospital_pk "
    "AND w.collection_week = lines.week) AS stored FROM lines WHERE row_reason IS NULL), "
    "o AS (SELECT lines.*, CASE WHEN row_reason IS NOT NULL THEN row_reason "
    "WHEN v.stored THEN 'duplicate_existing' WHEN v.rn = 1 THEN NULL "
    "WHEN v.first_file = lines.feed_file THEN 'duplicate_in_batch' ELSE 'duplicate_existing' END "
    "AS reject_reason FROM lines LEFT JOIN v USING (feed_file, line_no))")

LOAD_ALL_WEEKLY_FILES_SQL = (
    WEEKLY_OUTCOMES_SQL + " SELECT feed_file, line_no, hospital_pk, week AS collection_week, "
    "reject_reason FROM o")

WEEKLY_LOAD_COUNTS_SQL = (
    WEEKLY_OUTCOMES_SQL + ", firsts AS (SELECT hospital_pk, arg_min(feed_file, (received_at, feed_file, "
    "line_no)) AS f FROM o WHERE reject_reason IS NULL AND hospital_pk NOT IN "
    "(SELECT hospital_pk FROM hospital_info) GROUP BY hospital_pk) "
    "SELECT feed_file, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted, "
    "count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected, "
    "(SELECT count(*) FROM firsts WHERE firsts.f = o.feed_file) AS new_hospitals FROM o GROUP BY feed_file")

QUALITY_OUTCOMES_SQL = (
    QUALITY_LINES_SQL + ", v AS (SELECT feed_file, line_no, "
    "row_number() OVER (PARTITION BY hospital_pk, update_time ORDER BY received_at, feed_file, line_no) AS rn, "
    "first_value(feed_file) OVER (PARTITION BY hospital_pk, update_time ORDER BY received_at, feed_file, "
    "line_no) AS first_file, EXISTS (SELECT 1 FROM hospital_quality q WHERE q.hospital_pk = "
    "qlines.hospital_pk AND q.update_time = qlines.update_time) AS stored FROM qlines "
    "WHERE row_reason IS NULL), "
    "o AS (SELECT qlines.*, CASE WHEN row_reason IS NOT NULL THEN row_reason "
    "WHEN v.stored THEN 'duplicate_existing' WHEN v.rn = 1 THEN NULL "
    "WHEN v.first_file = qlines.feed_file THEN 'duplicate_in_batch' ELSE 'duplicate_existing' END "
    "AS reject_reason FROM qlines LEFT JOIN v USING (feed_file, line_no))")

LOAD_ALL_QUALITY_FILES_SQL = (
    QUALITY_OUTCOMES_SQL + " SELECT feed_file, line_no, hospital_pk, update_time, reject_reason FROM o")

QUALITY_LOAD_COUNTS_SQL = (
    QUALITY_OUTCOMES_SQL + ", firsts AS (SELECT hospital_pk, arg_min(feed_file, (received_at, feed_file, "
    "line_no)) AS f FROM o WHERE reject_reason IS NULL AND hospital_pk NOT IN "
    "(SELECT hospital_pk FROM hospital_info) GROUP BY hospital_pk) "
    "SELECT feed_file, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted, "
    "count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected, "
    "(SELECT count(*) FROM firsts WHERE firsts.f = o.feed_file) AS new_hospitals FROM o GROUP BY feed_file")
