"""Follow hospitals and files through the loads, and lay facts out flat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.schemas import COVID, ICU_BEDS, ICU_USED

ORIGIN = ("feed_file", "line_no", "received_at")
RESEND = r"-resend\.csv$"


def hospital_load_history(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Which lines of a hospital each file brought, accepted or rejected.

    ``outcomes`` has the line outcomes of each feed by its name. One row for
    each hospital key, feed and file; lines without a key are one group.
    ``load_no`` is the file's place among those of all feeds. Lists are in the
    order of line numbers and as long as a file has lines of the hospital.
    """
    lines = None
    for feed, judged in outcomes.items():
        part = judged.select(F.lit(feed).alias("feed"), *ORIGIN, "hospital_pk", "reject_reason")
        lines = part if lines is None else lines.unionByName(part)
    order = Window.orderBy("received_at", "feed_file", F.desc("feed"))  # one row for each file
    files = (lines.select("feed", "feed_file", "received_at").distinct()
             .withColumn("load_no", F.row_number().over(order)))
    line = F.struct("line_no", "reject_reason")
    accepted = F.col("reject_reason").isNull()
    lists = lines.groupBy("hospital_pk", "feed", "feed_file", "received_at").agg(
        F.array_sort(F.collect_list(F.when(accepted, F.col("line_no")))).alias("accepted_lines"),
        F.sort_array(F.collect_list(F.when(~accepted, line))).alias("rejected"))
    return lists.join(files, ["feed", "feed_file", "received_at"]).select(
        "hospital_pk", "feed", "feed_file", "load_no", "accepted_lines",
        F.col("rejected.line_no").alias("rejected_lines"),
        F.col("rejected.reject_reason").alias("reject_reasons"))


def resend_diff(feed: DataFrame, resends: DataFrame) -> DataFrame:
    """Lines of re-sent weekly files that differ from the first delivery.

    Equal lines of both files cancel out one to one. What is left is paired by
    hospital key and week in the order of line numbers: pairs are ``changed``,
    single lines ``removed`` or ``added``.
    """
    cells = [c for c in feed.columns if c not in ORIGIN]
    sent = feed.select("feed_file", "line_no", *cells).unionByName(resends.select("feed_file", "line_no", *cells))
    new = sent.where(F.col("feed_file").rlike(RESEND))
    names = new.select("feed_file").distinct().select(
        "feed_file", F.regexp_replace("feed_file", RESEND, ".csv").alias("original"))
    # One row for each re-sent file: lines of other files are never shuffled.
    old = (feed.withColumnRenamed("feed_file", "original").join(F.broadcast(names), "original")
           .select("feed_file", "line_no", *cells))
    lines = old.withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))

    lines = lines.withColumn("content", F.unhex(F.sha2(F.to_json(F.struct(*cells)), 256)))
    equal = Window.partitionBy("feed_file", "content").orderBy("side", "line_no")
    everywhere = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_side = Window.partitionBy("feed_file", "content", "side").orderBy("line_no")
    others = F.when(F.col("side") == "old", F.col("n_new")).otherwise(F.col("n") - F.col("n_new"))
    left = (lines.withColumn("n", F.count(F.lit(1)).over(everywhere))
            .withColumn("n_new", F.count_if(F.col("side") == "new").over(everywhere))
            .withColumn("place", F.row_number().over(of_side)).where(F.col("place") > others))

    pair = F.to_json(F.struct("hospital_pk", "collection_week"))
    of_pair = Window.partitionBy("feed_file", "pair", "side").orderBy("line_no")
    line = F.struct("line_no", *cells)
    both = (left.withColumn("pair", pair).repartition("feed_file", "pair")
            .withColumn("pair_no", F.row_number().over(of_pair)).groupBy("feed_file", "pair", "pair_no")
            .agg(*[F.first(F.when(F.col("side") == side, line), ignorenulls=True).alias(side) for side in ("old", "new")]))
    changed = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in cells]))
    return both.select(
        "feed_file", F.col("old.line_no").alias("old_line_no"), F.col("new.line_no").alias("new_line_no"),
        F.when(changed, "changed").when(F.col("new").isNull(), "removed").otherwise("added").alias("change"),
        *[F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in ("hospital_pk", "collection_week")],
        F.when(changed, differing).alias("changed_columns"))


def hospital_week_panel(weekly: DataFrame, info: DataFrame, quality: DataFrame) -> DataFrame:
    """Every stored hospital week with the hospital's state, the quality
    snapshot known by then and the hospital's stored week before.

    Weeks and snapshots of a hospital are lined up by date, so each week finds
    the latest snapshot without a join on ranges.
    """
    snapshot = ["update_time", "type_of_hospital", "ownership", "overall_quality_rating"]
    week = ["collection_week", COVID, ICU_USED, ICU_BEDS]
    rows = (weekly.select("hospital_pk", F.col("collection_week").alias("day"), F.lit(1).alias("kind"),
                          F.struct(*week).alias("week"))
            .unionByName(quality.select("hospital_pk", F.col("update_time").alias("day"), F.lit(0).alias("kind"),
                                        F.struct(*snapshot).alias("known")), allowMissingColumns=True))
    known = F.last("known", ignorenulls=True).over(Window.partitionBy("hospital_pk").orderBy("day", "kind"))
    before = F.lag("week").over(Window.partitionBy("hospital_pk").orderBy("day"))
    found = (rows.withColumn("known", known).where("kind = 1").withColumn("before", before)
             .join(info.select("hospital_pk", "state"), "hospital_pk", "left"))
    used, beds = (F.col(f"week.{c}").cast("double") for c in (ICU_USED, ICU_BEDS))
    return found.select(
        "hospital_pk", "week.collection_week", "state", *[F.col(f"known.{c}").alias(c) for c in snapshot],
        F.col(f"week.{COVID}").alias("covid"), F.when(beds != 0, used / beds).alias("icu_use"),
        F.col("before.collection_week").alias("previous_week"), F.col(f"before.{COVID}").alias("previous_covid"))
