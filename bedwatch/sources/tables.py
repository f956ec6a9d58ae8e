"""Readers for the stored tables and the feed tables.

A *table folder* holds one Parquet dataset per table, named after the table
(``hospital_info.parquet``, ``capacity_feed.parquet`` and so on). Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STORED_TABLES = ("hospital_info", "hospital_weekly", "hospital_quality")
FEED_TABLES = ("capacity_feed", "quality_feed")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Warehouse:
    """The three stored tables as one consistent set of DataFrames."""

    info: DataFrame
    weekly: DataFrame
    quality: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(*(read_table(spark, folder, t) for t in STORED_TABLES))


def capacity_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capacity_feed")


def quality_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_feed")
