"""Type-2 history of the hospital dimension across a backfill.

The dimension itself keeps only the latest attributes (type 1). This job
replays the accepted lines of both feeds in load order on top of the stored
rows and keeps a new version whenever the five attributes change.

The window is per hospital and runs over accepted lines only: at most one per
hospital and week plus one per snapshot, so a group's size is bounded by the
calendar, not by the feed volume or by repeated lines of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.operators.outcomes import with_load_order
from bedwatch.schemas import INFO_ATTRIBUTES


def change_history(info: DataFrame, outcome_sets: Sequence[DataFrame],
                   files: DataFrame) -> DataFrame:
    """Versions of ``(state, hospital_name, address, city, zip)`` per hospital.

    ``outcome_sets`` are line outcomes of one or more feeds and ``files`` the
    joint arrival ranks of their files (see ``loads.joint_file_arrival``).
    """
    parts = []
    for out in outcome_sets:
        acc = out.where(F.col("reject_reason").isNull()).drop("file_rank", "load_ord")
        acc = with_load_order(acc, files)
        parts.append(acc.select(
            "hospital_pk", F.rtrim("state").alias("state"),
            *[c for c in INFO_ATTRIBUTES if c != "state"], "load_ord",
            F.col("feed_file").alias("from_feed_file"), F.col("line_no").alias("from_line_no")))
    stored = info.select(
        "hospital_pk", *INFO_ATTRIBUTES, F.lit(-1).cast("bigint").alias("load_ord"),
        F.lit(None).cast("string").alias("from_feed_file"),
        F.lit(None).cast("bigint").alias("from_line_no"))
    rows = stored
    for p in parts:
        rows = rows.unionByName(p)

    w = Window.partitionBy("hospital_pk").orderBy("load_ord")
    same = F.lit(True)
    for c in INFO_ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (F.row_number().over(w) == 1) | ~same
    flagged = rows.withColumn("_new", starts)
    versioned = flagged.withColumn(
        "version", F.sum(F.col("_new").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return versioned.where("_new").select(
        "hospital_pk", F.col("version").cast("int"), *INFO_ATTRIBUTES,
        "from_feed_file", "from_line_no")
