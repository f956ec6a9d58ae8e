"""Jobs over the stored history: trends, every-week reports and summaries.

Week-over-week logic works on *loaded* weeks: the previous week of W is the
latest loaded week before W, whatever the gap. ``loaded_week_pairs`` maps
each week to its previous week over one row per distinct week; the facts are
then joined to that small mapping (adaptive execution broadcasts it once its
size is known) instead of being windowed per hospital.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.operators.periods import WEEK, current_week, loaded_week_pairs
from bedwatch.operators.topk import top_k_per_group
from bedwatch.plans.reports import latest_snapshot_as_of
from bedwatch.schemas import (
    ADULT_OCC, COVID, ICU_BEDS, ICU_COVID, ICU_USED, MEASURES, PED_OCC, SUM_DEC)

RATING = "overall_quality_rating"


def _with_state(weekly: DataFrame, info: DataFrame, cols=("state",)) -> DataFrame:
    return weekly.join(info.select("hospital_pk", *cols), "hospital_pk", "inner")


def covid_by_state_week(weekly: DataFrame, info: DataFrame) -> DataFrame:
    """COVID beds in use per stored state and week over the whole history."""
    return (_with_state(weekly.select("hospital_pk", WEEK, COVID), info)
            .groupBy("state", WEEK)
            .agg(F.sum(COVID).cast(SUM_DEC).alias("total_covid"),
                 F.count(F.lit(1)).alias("hospitals")))


def icu_use_by_state_week(weekly: DataFrame, info: DataFrame) -> DataFrame:
    """ICU capacity, ICU use and COVID ICU patients per state and week."""
    return (_with_state(weekly.select("hospital_pk", WEEK, ICU_BEDS, ICU_USED, ICU_COVID), info)
            .groupBy("state", WEEK)
            .agg(F.sum(ICU_BEDS).cast(SUM_DEC).alias("icu_beds"),
                 F.sum(ICU_USED).cast(SUM_DEC).alias("icu_used"),
                 F.sum(ICU_COVID).cast(SUM_DEC).alias("icu_covid")))


def weekly_measure_totals(weekly: DataFrame) -> DataFrame:
    """Row count and the sum of every measure per loaded week."""
    return weekly.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(m).cast(SUM_DEC).alias(m) for m in MEASURES])


def measure_completeness_by_week(weekly: DataFrame) -> DataFrame:
    """Per week and measure: rows that week and rows carrying the measure."""
    per_week = weekly.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(m).alias(f"p{i}") for i, m in enumerate(MEASURES)])
    pairs = ", ".join(f"'{m}', p{i}" for i, m in enumerate(MEASURES))
    return per_week.selectExpr(
        WEEK, f"stack({len(MEASURES)}, {pairs}) as (measure, present)", "row_count"
    ).select(WEEK, "measure", "row_count", "present")


def covid_by_county(weekly: DataFrame, info: DataFrame, as_of) -> DataFrame:
    """Current-week COVID beds in use per stored county FIPS code."""
    week = current_week(weekly, as_of)
    rows = weekly.where(F.col(WEEK) == week).select("hospital_pk", COVID)
    return (_with_state(rows, info, ("fips_code",))
            .groupBy("fips_code")
            .agg(F.sum(COVID).cast(SUM_DEC).alias("total_covid"),
                 F.count(F.lit(1)).alias("hospitals")))


def _week_pairs(weekly: DataFrame) -> DataFrame:
    return loaded_week_pairs(weekly).where(F.col("previous_week").isNotNull())


def _with_week_before(values: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add ``lw``, the hospital's value ``v`` in the loaded week before; leave
    out rows of hospitals that have none there.

    ``values`` has one row for each hospital and week. The window holds one
    hospital's weeks, so its size is the number of loaded weeks at most.
    """
    weeks = Window.partitionBy("hospital_pk").orderBy(WEEK)
    lagged = values.select("*", F.lag(WEEK).over(weeks).alias("last_reported"), F.lag("v").over(weeks).alias("lw"))
    return (lagged.join(_week_pairs(weekly), WEEK)
            .where(F.col("last_reported") == F.col("previous_week")).drop("last_reported"))


def hospital_week_over_week(weekly: DataFrame) -> DataFrame:
    """Each hospital's COVID change between every loaded week and the loaded
    week before it, when both values are present."""
    values = (weekly.where(F.col(COVID).isNotNull())
              .groupBy("hospital_pk", WEEK).agg(F.max(COVID).alias("v")))
    return _with_week_before(values, weekly).select(
        "hospital_pk", WEEK, "previous_week", F.col("v").alias("covid_ct"), F.col("lw").alias("covid_lw"),
        (F.col("v") - F.col("lw")).cast("decimal(19,6)").alias("change"))


def state_increases_every_week(weekly: DataFrame, info: DataFrame) -> DataFrame:
    """The state increases report for every loaded week with a previous week."""
    totals = (_with_state(weekly.select("hospital_pk", WEEK, COVID), info)
              .groupBy("state", WEEK).agg(F.sum(COVID).cast(SUM_DEC).alias("total")))
    cur = totals.join(_week_pairs(weekly), WEEK, "inner")
    prev = totals.select(F.col("state").alias("p_state"), F.col(WEEK).alias("p_week"),
                         F.col("total").alias("covid_cases_lw"))
    joined = cur.join(prev, cur["state"].eqNullSafe(prev["p_state"])
                      & (cur["previous_week"] == prev["p_week"]), "inner")
    return (joined.where(F.col("total") > F.col("covid_cases_lw"))
            .select(WEEK, "state", F.col("total").alias("covid_cases_ct"), "covid_cases_lw",
                    (F.col("total") - F.col("covid_cases_lw")).cast(SUM_DEC).alias("diff")))


def hospital_changes_every_week(weekly: DataFrame, info: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest hospital changes for every loaded week at once."""
    sums = (weekly.join(info.select("hospital_pk"), "hospital_pk", "left_semi")
            .groupBy("hospital_pk", WEEK).agg(F.sum(COVID).cast(SUM_DEC).alias("v"))
            .where(F.col("v").isNotNull()))
    changes = _with_week_before(sums, weekly).withColumn("diff", F.abs(F.col("v") - F.col("lw")).cast(SUM_DEC))
    top = top_k_per_group(changes, [WEEK], [F.col("diff").desc(), F.col("hospital_pk").asc()],
                          k, rank_col="change_rank", spread_by="hospital_pk")
    return (top.join(info.select("hospital_pk", "hospital_name", "address"), "hospital_pk")
            .select(WEEK, F.col("change_rank").cast("int"), "hospital_pk", "hospital_name",
                    "address", "diff"))


def hospital_reporting_gaps(weekly: DataFrame) -> DataFrame:
    """Weeks, in 7-day steps from a hospital's first to last stored week,
    for which the hospital has no row."""
    reported = weekly.select("hospital_pk", WEEK).distinct()
    spans = reported.groupBy("hospital_pk").agg(F.min(WEEK).alias("a"), F.max(WEEK).alias("b"))
    expected = spans.select(
        "hospital_pk",
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("missing_week"))
    return expected.join(reported.withColumnRenamed(WEEK, "missing_week"),
                         ["hospital_pk", "missing_week"], "left_anti")


def hospital_activity_summary(weekly: DataFrame, info: DataFrame) -> DataFrame:
    """Per stored hospital: first and last week, weeks reported, peak COVID
    beds in use and the earliest week of that peak."""
    # Of equal peaks the earliest week is the largest once its sign is turned.
    beds_then_week = F.when(F.col(COVID).isNotNull(), F.struct(
        F.col(COVID).alias("beds"), (-F.unix_date(WEEK)).alias("minus_day")))
    per = weekly.groupBy("hospital_pk").agg(
        F.min(WEEK).alias("first_week"), F.max(WEEK).alias("last_week"),
        F.count(F.lit(1)).alias("weeks_reported"), F.max(beds_then_week).alias("peak"))
    return (info.select("hospital_pk").join(per, "hospital_pk", "left")
            .select("hospital_pk", "first_week", "last_week",
                    F.coalesce("weeks_reported", F.lit(0)).cast("bigint").alias("weeks_reported"),
                    F.col("peak.beds").cast("decimal(18,6)").alias("peak_covid"),
                    F.date_from_unix_date(-F.col("peak.minus_day")).alias("peak_week")))


def latest_rating_as_of(quality: DataFrame, as_of) -> DataFrame:
    """Each hospital's most recent snapshot on or before ``as_of``."""
    return latest_snapshot_as_of(quality, as_of)


def rating_changes(quality: DataFrame) -> DataFrame:
    """Consecutive snapshot pairs of a hospital whose ratings differ.

    The window is per hospital and holds one row per snapshot date, so its
    size is bounded by the number of snapshots, not by the data volume.
    """
    snaps = quality.select("hospital_pk", "update_time", RATING).distinct()
    w = Window.partitionBy("hospital_pk").orderBy("update_time")
    pairs = snaps.select(
        "hospital_pk",
        F.lag("update_time").over(w).alias("from_time"),
        F.col("update_time").alias("to_time"),
        F.lag(RATING).over(w).alias("from_rating"),
        F.col(RATING).alias("to_rating"))
    return pairs.where(F.col("from_rating").isNotNull() & F.col("to_rating").isNotNull()
                       & (F.col("from_rating") != F.col("to_rating")))


def beds_by_hospital_type(weekly: DataFrame, quality: DataFrame, as_of) -> DataFrame:
    """Current-week beds in use by type and ownership of each hospital's
    latest snapshot on or before ``as_of``."""
    week = current_week(weekly, as_of)
    beds = (weekly.where(F.col(WEEK) == week).groupBy("hospital_pk")
            .agg((F.sum(ADULT_OCC) + F.sum(PED_OCC)).alias("bed_in_use")))
    kinds = latest_snapshot_as_of(quality, as_of).select(
        "hospital_pk", "type_of_hospital", "ownership")
    return (beds.join(kinds, "hospital_pk", "inner")
            .groupBy("type_of_hospital", "ownership")
            .agg(F.sum("bed_in_use").cast(SUM_DEC).alias("beds"),
                 F.count(F.lit(1)).alias("hospitals")))


def quality_snapshot_summary(quality: DataFrame) -> DataFrame:
    """Per snapshot date: hospitals, rated hospitals, the 1-5 distribution,
    other ratings and the mean rating."""
    r = F.col(RATING)
    counts = [F.count_if(r == i).alias(f"r{i}") for i in range(1, 6)]
    out = quality.groupBy("update_time").agg(
        F.count(F.lit(1)).alias("hospitals"), F.count(r).alias("rated"), *counts,
        F.count_if(r.isNotNull() & ~r.isin(1, 2, 3, 4, 5)).alias("other_rating"),
        F.avg(r.cast("double")).alias("mean_rating"))
    return out


def approx_covid_quantiles_by_state(weekly: DataFrame, info: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hospital-week COVID
    values per state; each is an actual value with rank error about
    1/``accuracy`` of the count. Sketches merge map-side."""
    rows = _with_state(weekly.select("hospital_pk", COVID), info).where(F.col(COVID).isNotNull())
    q = F.percentile_approx(COVID, [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("state", "n", *[F.col("q")[i].cast("decimal(18,6)").alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])])


# --------------------------------------------------------------------------
# DuckDB restatements used by the tests to cross-check the plans above.
COVID_BY_STATE_WEEK_SQL = (
    "SELECT state, collection_week, sum(inpatient_beds_used_covid_7_day_avg) AS total_covid, "
    "count(*) AS hospitals FROM hospital_weekly JOIN hospital_info USING (hospital_pk) "
    "GROUP BY state, collection_week")

WEEKLY_MEASURE_TOTALS_SQL = (
    "SELECT collection_week, count(*) AS row_count, "
    + ", ".join(f"sum({m}) AS {m}" for m in MEASURES)
    + " FROM hospital_weekly GROUP BY collection_week")

_PAIRS_SQL = (
    "pairs AS (SELECT collection_week, lag(collection_week) OVER (ORDER BY collection_week) "
    "AS previous_week FROM (SELECT DISTINCT collection_week FROM hospital_weekly))")

HOSPITAL_WEEK_OVER_WEEK_SQL = (
    f"WITH {_PAIRS_SQL}, v AS (SELECT hospital_pk, collection_week, max(inpatient_beds_used_covid_7_day_avg) AS v "
    "FROM hospital_weekly WHERE inpatient_beds_used_covid_7_day_avg IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.hospital_pk, a.collection_week, p.previous_week, a.v AS covid_ct, b.v AS covid_lw, "
    "a.v - b.v AS change FROM v a JOIN pairs p USING (collection_week) "
    "JOIN v b ON b.hospital_pk = a.hospital_pk AND b.collection_week = p.previous_week")

STATE_INCREASES_EVERY_WEEK_SQL = (
    f"WITH {_PAIRS_SQL}, t AS (SELECT state, collection_week, sum(inpatient_beds_used_covid_7_day_avg) AS total "
    "FROM hospital_weekly JOIN hospital_info USING (hospital_pk) GROUP BY 1, 2) "
    "SELECT a.collection_week, a.state, a.total AS covid_cases_ct, b.total AS covid_cases_lw, "
    "a.total - b.total AS diff FROM t a JOIN pairs p USING (collection_week) "
    "JOIN t b ON b.state IS NOT DISTINCT FROM a.state AND b.collection_week = p.previous_week "
    "WHERE a.total > b.total")

HOSPITAL_CHANGES_EVERY_WEEK_SQL = (
    f"WITH {_PAIRS_SQL}, s AS (SELECT hospital_pk, collection_week, "
    "sum(inpatient_beds_used_covid_7_day_avg) AS v FROM hospital_weekly "
    "WHERE hospital_pk IN (SELECT hospital_pk FROM hospital_info) GROUP BY 1, 2), "
    "d AS (SELECT a.collection_week, a.hospital_pk, abs(a.v - b.v) AS diff FROM s a "
    "JOIN pairs p USING (collection_week) JOIN s b ON b.hospital_pk = a.hospital_pk "
    "AND b.collection_week = p.previous_week WHERE a.v IS NOT NULL AND b.v IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY collection_week ORDER BY diff DESC, hospital_pk) "
    "AS change_rank FROM d) SELECT collection_week, CAST(change_rank AS INTEGER) AS change_rank, "
    "hospital_pk, hospital_name, address, diff FROM r JOIN hospital_info USING (hospital_pk) "
    "WHERE change_rank <= 10")

HOSPITAL_REPORTING_GAPS_SQL = (
    "WITH s AS (SELECT hospital_pk, min(collection_week) AS a, max(collection_week) AS b "
    "FROM hospital_weekly GROUP BY 1), e AS (SELECT hospital_pk, CAST(unnest(generate_series(a, b, "
    "INTERVAL 7 DAY)) AS DATE) AS missing_week FROM s) SELECT * FROM e WHERE NOT EXISTS "
    "(SELECT 1 FROM hospital_weekly w WHERE w.hospital_pk = e.hospital_pk "
    "AND w.collection_week = e.missing_week)")

RATING_CHANGES_SQL = (
    "WITH s AS (SELECT DISTINCT hospital_pk, update_time, overall_quality_rating FROM hospital_quality), "
    "p AS (SELECT hospital_pk, lag(update_time) OVER w AS from_time, update_time AS to_time, "
    "lag(overall_quality_rating) OVER w AS from_rating, overall_quality_rating AS to_rating FROM s "
    "WINDOW w AS (PARTITION BY hospital_pk ORDER BY update_time)) SELECT * FROM p "
    "WHERE from_rating IS NOT NULL AND to_rating IS NOT NULL AND from_rating <> to_rating")

QUALITY_SNAPSHOT_SUMMARY_SQL = (
    "SELECT update_time, count(*) AS hospitals, count(overall_quality_rating) AS rated, "
    + ", ".join(f"count(*) FILTER (WHERE overall_quality_rating = {i}) AS r{i}" for i in range(1, 6))
    + ", count(*) FILTER (WHERE overall_quality_rating NOT IN (1, 2, 3, 4, 5)) AS other_rating, "
    "CAST(avg(overall_quality_rating) AS DOUBLE) AS mean_rating FROM hospital_quality GROUP BY update_time")
