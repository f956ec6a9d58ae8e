"""How weekly figures change after their first delivery, and without one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.operators.outcomes import file_arrival, file_of, line_of, with_load_order
from bedwatch.operators.rows import prepare_weekly_lines
from bedwatch.schemas import COVID, MEASURES

KEYS = ("hospital_pk", "collection_week")
SECONDS_A_DAY = 86_400


def reporting_delays(outcomes: DataFrame) -> DataFrame:
    """How complete each week was after each delay.

    ``outcomes`` has the weekly lines with their reject reason. One row for
    each week and each delay with accepted lines, in whole weeks from the week
    to the UTC day on which a file arrived. The windows run over these rows, a
    few for each week, and not over lines.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / SECONDS_A_DAY).cast("int"))
    delay = F.floor(F.datediff(arrived, "collection_week") / 7).cast("int")
    by_delay = (outcomes.where(F.col("reject_reason").isNull())
                .groupBy("collection_week", delay.alias("delay_weeks"))
                .agg(F.count(F.lit(1)).alias("new_lines"), F.sum(COVID).alias("covid")))
    week = Window.partitionBy("collection_week")
    so_far = week.orderBy("delay_weeks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = F.sum("new_lines").over(so_far)
    return by_delay.select(
        "collection_week", "delay_weeks", "new_lines", lines.alias("lines_so_far"),
        F.sum("covid").over(so_far).cast("decimal(38,6)").alias("covid_so_far"),
        (lines / F.sum("new_lines").over(week)).alias("share_so_far"))


def newest_versions(weekly: DataFrame, *feeds: DataFrame) -> DataFrame:
    """The newest valid version of each hospital week.

    A stored row is older than all lines; lines are ordered by arrival, file
    and line number. ``feed_file`` and ``line_no`` tell where the version comes
    from (null: stored), ``versions`` how many different sets of measures the
    hospital week has had. Equal versions are merged first, which also spreads
    a hospital key with many lines over tasks.
    """
    origin = F.struct("received_at", "feed_file", "line_no")
    versions = weekly.select(*KEYS, *MEASURES, F.struct(
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("feed_file"),
        F.lit(None).cast("bigint").alias("line_no")).alias("origin"))
    for feed in feeds:
        versions = versions.unionByName(prepare_weekly_lines(feed).select(
            *KEYS, *MEASURES, F.when(F.col("row_reason").isNull(), origin).alias("origin")))
    different = (versions.groupBy(*KEYS, *MEASURES).agg(F.max("origin").alias("origin"))
                 .where(F.col("origin").isNotNull()))
    newest = different.groupBy(*KEYS).agg(
        F.max(F.struct("origin", *MEASURES)).alias("newest"), F.count(F.lit(1)).alias("versions"))
    return newest.select(*KEYS, *(f"newest.{m}" for m in MEASURES),
                         "newest.origin.feed_file", "newest.origin.line_no", "versions")


def first_resent_file(feed: DataFrame) -> str | None:
    """The first weekly file by name that was also delivered as a ``-resend``
    copy, if any (one value to Spark's driver)."""
    names = feed.select("feed_file").distinct()
    copies = names.where(F.col("feed_file").endswith("-resend.csv")).select(
        F.regexp_replace("feed_file", "-resend\\.csv$", ".csv").alias("feed_file"))
    return names.join(copies, "feed_file", "left_semi").agg(F.min("feed_file")).first()[0]


def retracted_keys(feed: DataFrame, stored: DataFrame, feed_file: str | None) -> DataFrame:
    """What changes in the weekly history if ``feed_file`` had never arrived.

    One row for each hospital week accepted from that file: the accepted line,
    and the line of another file that takes its place (null if there is none).
    A key's line is its first valid one in load order, so both follow from two
    minimums per key over one pass of the feed.
    """
    files = file_arrival(feed)
    lines = with_load_order(prepare_weekly_lines(feed), files)
    valid, gone = F.col("row_reason").isNull(), F.col("feed_file").eqNullSafe(F.lit(feed_file))
    firsts = lines.groupBy(*KEYS).agg(F.min(F.when(valid & gone, F.col("load_ord"))).alias("old"),
                                             F.min(F.when(valid & ~gone, F.col("load_ord"))).alias("new"))
    accepted = firsts.where(F.col("old").isNotNull() & (F.col("new").isNull() | (F.col("old") < F.col("new"))))
    names = files.select(F.col("file_rank").cast("bigint"), F.col("feed_file").alias("new_file"))
    return (accepted.join(stored.select(*KEYS), list(KEYS), "left_anti")
            .withColumn("file_rank", file_of(F.col("new"))).join(names, "file_rank", "left")
            .select(*KEYS, line_of(F.col("old")).alias("retracted_line_no"), "new_file",
                    line_of(F.col("new")).alias("new_line_no")))
