"""Current and previous loaded weeks for a cutoff date.

The *current* week is the latest collection week on or before the cutoff,
over all hospitals; the *previous* week is the latest loaded week strictly
before it, whatever the gap. Both are uncorrelated scalar subqueries, so each
report stays one plan: Spark runs the one-row subquery first and then filters
the fact scan with its value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

WEEK = "collection_week"


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO text or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def current_week(weekly: DataFrame, as_of) -> Column:
    """Latest loaded week on or before ``as_of`` (null if none)."""
    return (weekly.where(F.col(WEEK) <= as_date(as_of))
            .agg(F.max(WEEK)).scalar())


def previous_week(weekly: DataFrame, as_of) -> Column:
    """Latest loaded week strictly before the current week (null if none)."""
    return (weekly.where(F.col(WEEK) < current_week(weekly, as_of))
            .agg(F.max(WEEK)).scalar())


def current_and_previous_week(weekly: DataFrame, as_of) -> DataFrame:
    """One row: ``current_week`` and ``previous_week`` for ``as_of``."""
    cut = weekly.where(F.col(WEEK) <= as_date(as_of)).select(WEEK)
    ranked = cut.groupBy().agg(F.max(WEEK).alias("current_week"))
    prev = cut.where(F.col(WEEK) < current_week(weekly, as_of)).agg(
        F.max(WEEK).alias("previous_week"))
    return ranked.select(
        "current_week",
        F.when(F.col("current_week").isNotNull(), prev.scalar()).alias("previous_week"))


def loaded_week_pairs(weekly: DataFrame) -> DataFrame:
    """One row per loaded week with ``previous_week`` (null for the first).

    The input is reduced to its distinct weeks first, so the ordering window
    runs over one row per calendar week, however large the table grows.
    """
    weeks = weekly.select(WEEK).distinct()
    return weeks.select(
        WEEK, F.lag(WEEK).over(Window.orderBy(WEEK)).alias("previous_week"))
