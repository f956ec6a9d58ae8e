"""Load outcomes of feed lines, computed for many files at once.

Files load one after another in *load order*: by arrival time, then file
name, and inside a file by line number. A line that passes the row rules is

- ``duplicate_existing`` when its key is already stored, or was accepted by
  an earlier file;
- ``duplicate_in_batch`` when an earlier line of the same file with the same
  key passed the row rules;
- accepted otherwise.

So, per key, only the first valid line in load order can be accepted, and
then only when the key was not stored before. That makes the sequential
semantics a set computation: one partial aggregate per key (min of the load
order), one join with the stored keys (both sides one row per key), and one
join back to the lines. The aggregate combines map-side, so a key with a
large share of the lines never lands whole in one task. For the join back the
lines of every key are dealt to ``SALTS`` groups by line number. The result of
a key goes to the groups that have lines of it, and to no others.

The load order is packed into one ``bigint``: the file's arrival rank in the
high bits and the line number in the low 40 bits, so every per-key minimum
is a plain hash aggregate inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from bedwatch.schemas import DUPLICATE_EXISTING, DUPLICATE_IN_BATCH

LINE_BITS = 40
#: Groups that the lines of each key are dealt to in the join with its result.
SALTS = 16


def file_arrival(feed: DataFrame) -> DataFrame:
    """One row per delivered file: ``feed_file``, ``received_at``, ``lines`` and
    ``file_rank`` (1-based, by arrival time then name).

    The window runs over one row per file, after a partial aggregate of the
    lines, so its size is the number of files, not the number of lines.
    """
    files = feed.groupBy("feed_file", "received_at").agg(F.count(F.lit(1)).alias("lines"))
    return files.withColumn(
        "file_rank", F.row_number().over(Window.orderBy("received_at", "feed_file")))


def with_load_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``load_ord``: file rank and line number packed in one bigint. Lines
    of files that ``files`` lacks are left out. There's one row for each file, so
    these go to every task, and lines are not shuffled by file."""
    ranks = F.broadcast(files.select("feed_file", "received_at", "file_rank"))
    return lines.join(ranks, ["feed_file", "received_at"]).withColumn(
        "load_ord", F.shiftleft(F.col("file_rank").cast("bigint"), LINE_BITS) + F.col("line_no"))


def file_of(load_ord: Column) -> Column:
    """The file rank packed in a load order."""
    return F.shiftright(load_ord, LINE_BITS)


def line_of(load_ord: Column) -> Column:
    """The line number packed in a load order."""
    return load_ord.bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def first_valid_per_key(lines: DataFrame, keys: Sequence[str],
                        reason_col: str = "row_reason") -> DataFrame:
    """One row per key among lines that pass the row rules: ``first_ord`` (load
    order of its first line) and ``valid_lines``.

    Validity is folded into the aggregate instead of a filter before it: a
    filter on the rule result would be pushed below the cleaning projections
    and repeat their work inside the predicate.
    """
    valid = F.col(reason_col).isNull()
    return (lines.groupBy(*keys)
            .agg(F.min(F.when(valid, F.col("load_ord"))).alias("first_ord"),
                 F.count_if(valid).alias("valid_lines"))
            .where(F.col("valid_lines") > 0))


def stored_key_set(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of a stored table, flagged ``stored`` (copies collapse)."""
    return stored.select(*keys).distinct().withColumn("stored", F.lit(True))


def _with_stored(rows: DataFrame, keys: Sequence[str], stored: DataFrame | None) -> DataFrame:
    if stored is None:
        return rows.withColumn("stored", F.lit(False))
    return (rows.join(stored_key_set(stored, keys), list(keys), "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))


def key_outcomes(lines: DataFrame, keys: Sequence[str], stored: DataFrame | None,
                 reason_col: str = "row_reason") -> DataFrame:
    """Per key: first valid line in load order and whether it was stored."""
    return _with_stored(first_valid_per_key(lines, keys, reason_col), keys, stored)


def assign_outcomes(lines: DataFrame, keys: Sequence[str], stored: DataFrame | None,
                    reason_col: str = "row_reason") -> DataFrame:
    """Add ``reject_reason`` (null when accepted) to every line.

    ``lines`` needs ``load_ord`` (see ``with_load_order``), the key columns and
    the row reason; ``stored`` holds the keys present before the first file.
    """
    dealt = lines.withColumn("_salt", F.pmod(F.col("load_ord"), F.lit(SALTS)).cast("int"))
    groups = first_valid_per_key(dealt, [*keys, "_salt"], reason_col).drop("valid_lines")
    # At most SALTS rows of a key meet in this window.
    groups = groups.withColumn("first_ord", F.min("first_ord").over(Window.partitionBy(*keys)))
    joined = dealt.join(_with_stored(groups, keys, stored), [*keys, "_salt"], "left").drop("_salt")
    reason = (F.when(F.col(reason_col).isNotNull(), F.col(reason_col))
              .when(F.col("stored"), F.lit(DUPLICATE_EXISTING))
              .when(F.col("load_ord") == F.col("first_ord"), F.lit(None).cast("string"))
              .when(file_of(F.col("load_ord")) == file_of(F.col("first_ord")),
                    F.lit(DUPLICATE_IN_BATCH))
              .otherwise(F.lit(DUPLICATE_EXISTING)))
    return joined.withColumn("reject_reason", reason).drop("stored", "first_ord")
