"""Read raw feed CSV files into feed-line DataFrames.

Every column is read as text and picked by header name, so column order and
extra columns do not matter; a missing column fails early. Each line gets its
origin: ``feed_file`` (base name), ``line_no`` (1-based, header excluded) and
``received_at`` (the file's modification time unless given).

Files are read with ``multiLine`` so that quoted line breaks stay inside a
cell; a file is then read by one task. Without it a large file is read in
several splits. Either way a line's number is its place in its split after the
lines of the splits before, from one row for each split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bedwatch.schemas import QUALITY_CSV_HEADERS, WEEKLY_FEED_COLUMNS


def _read(spark: SparkSession, paths: list[str], multiline: bool = True) -> DataFrame:
    return (spark.read.options(header=True, escape='"', multiLine=multiline,
                               inferSchema=False, mode="PERMISSIVE")
            .csv(paths).select("*", "_metadata.file_path", "_metadata.file_block_start",
                               "_metadata.file_modification_time"))


def _with_origin(df: DataFrame, received_at: dt.datetime | None) -> DataFrame:
    df = df.withColumn("_row", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (df.groupBy("file_path", "file_block_start")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    arrival = F.lit(received_at) if received_at is not None else F.col("file_modification_time")
    return (df.join(F.broadcast(splits), ["file_path", "file_block_start"])
            .withColumn("feed_file", F.element_at(F.split("file_path", "/"), -1))
            .withColumn("line_no", F.col("_row") - F.col("_first") + F.col("_before") + 1)
            .withColumn("received_at", arrival.cast("timestamp")))


def _require(df: DataFrame, columns, kind: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{kind} feed file lacks columns: {missing}")


def read_weekly_csv(spark: SparkSession, paths: list[str] | str,
                    received_at: dt.datetime | None = None, multiline: bool = True) -> DataFrame:
    """Weekly capacity CSV files as feed lines (the 17 used columns)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = _read(spark, paths, multiline)
    _require(df, WEEKLY_FEED_COLUMNS, "weekly")
    df = _with_origin(df, received_at)
    return df.select("feed_file", "line_no", "received_at", *WEEKLY_FEED_COLUMNS)


def read_quality_csv(spark: SparkSession, paths: list[str] | str, snapshot_date: str,
                     received_at: dt.datetime | None = None, multiline: bool = True) -> DataFrame:
    """Quality snapshot CSV files as feed lines, with the snapshot date as
    typed by the operator and the columns renamed to feed names."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = _read(spark, paths, multiline)
    _require(df, QUALITY_CSV_HEADERS, "quality")
    df = _with_origin(df, received_at)
    return df.select("feed_file", "line_no", "received_at",
                     F.lit(snapshot_date).alias("snapshot_date"),
                     *[F.col(f"`{h}`").alias(n) for h, n in QUALITY_CSV_HEADERS.items()])
