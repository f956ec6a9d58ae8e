"""Hospitals that loads split over several spellings of one id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.sources.tables import Warehouse

ID_LENGTH = 6


def true_id(pk: Column) -> Column:
    """The id without outer spaces, filled with zeros on the left. Longer ones
    aren't cut."""
    text = F.trim(pk)
    return F.when(F.length(text) < ID_LENGTH, F.lpad(text, ID_LENGTH, "0")).otherwise(text)


def _other_spellings(rows: DataFrame) -> DataFrame:
    pk = F.col("hospital_pk")
    return rows.where(true_id(pk) != pk).withColumn("true_id", true_id(pk))


def _merged(rows: DataFrame, date: str | None) -> DataFrame:
    """``rows`` under their true ids, one for each id and date. The row that
    was stored under the true id stays, else that of the first spelling.

    Rows with a true id, nearly all, are neither moved nor compared.
    """
    keys, pk = ["hospital_pk"] + ([date] if date else []), F.col("hospital_pk")
    first = (_other_spellings(rows).groupBy("true_id", *keys[1:])
             .agg(F.min(F.struct("hospital_pk", F.struct(*rows.columns).alias("row"))).alias("first"))
             .select(F.col("true_id").alias("hospital_pk"), *[f"first.row.{c}" for c in rows.columns if c != "hospital_pk"]))
    proper = rows.where(true_id(pk) == pk)
    taken = proper.join(first.select(*keys), keys, "left_semi").select(*keys)
    return proper.unionByName(first.join(taken, keys, "left_anti"))


def unify_ids(tables: Warehouse) -> Warehouse:
    """The three tables with each hospital under one id."""
    return Warehouse(_merged(tables.info, None), _merged(tables.weekly, "collection_week"),
                     _merged(tables.quality, "update_time"))


def merged_hospitals(before: Warehouse, after: Warehouse) -> DataFrame:
    """One row for each hospital that was spelled otherwise anywhere: all its
    ``spellings``, its fact rows in ``after`` and those that gave way."""
    spelled = reduce(DataFrame.unionByName, [
        t.select("hospital_pk").distinct() for t in (before.info, before.weekly, before.quality)]).distinct()
    split = (spelled.groupBy(true_id(F.col("hospital_pk")).alias("true_id"))
             .agg(F.array_sort(F.collect_set("hospital_pk")).alias("spellings"))
             .where((F.size("spellings") > 1) | (F.col("spellings")[0] != F.col("true_id"))))

    def rows_of(tables: Warehouse, when: str) -> DataFrame:
        parts = [t.select(true_id(F.col("hospital_pk")).alias("true_id"), F.lit(name).alias("fact"))
                 for name, t in (("weekly", tables.weekly), ("quality", tables.quality))]
        return reduce(DataFrame.unionByName, parts).select("*", F.lit(when).alias("when"))

    def rows(fact: str, when: str) -> Column:
        return F.count_if((F.col("fact") == fact) & (F.col("when") == when))

    counts = rows_of(before, "before").unionByName(rows_of(after, "after")).groupBy("true_id").agg(
        rows("weekly", "after").alias("weekly_rows"), rows("quality", "after").alias("quality_rows"),
        F.count_if(F.col("when") == "before").alias("all_rows"))
    kept = [F.coalesce(c, F.lit(0)).alias(c) for c in ("weekly_rows", "quality_rows")]
    dropped = F.coalesce(F.col("all_rows") - F.col("weekly_rows") - F.col("quality_rows"), F.lit(0))
    return split.join(counts, "true_id", "left").select(
        F.col("true_id").alias("hospital_pk"), "spellings", *kept, dropped.alias("dropped_rows"))
