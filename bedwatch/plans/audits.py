"""Checks of the stored tables against the rules the loaders enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.schemas import MEASURES


def count_hospitals(info: DataFrame) -> DataFrame:
    """One row: the number of hospitals in the dimension."""
    return info.agg(F.count(F.lit(1)).alias("hospitals"))


def orphan_fact_audit(weekly: DataFrame, quality: DataFrame, info: DataFrame) -> DataFrame:
    """Fact rows whose hospital has no dimension row (empty when none)."""
    pks = info.select("hospital_pk")
    w = (weekly.join(pks, "hospital_pk", "left_anti")
         .select(F.lit("hospital_weekly").alias("fact_table"), "hospital_pk",
                 F.col("collection_week").alias("fact_date")))
    q = (quality.join(pks, "hospital_pk", "left_anti")
         .select(F.lit("hospital_quality").alias("fact_table"), "hospital_pk",
                 F.col("update_time").alias("fact_date")))
    return w.unionByName(q).distinct()


def _rule_counts(df: DataFrame, table: str, keys: list[str],
                 rules: list[tuple[str, Column]]) -> DataFrame:
    """Violations per rule, from one grouping by key; ``duplicate_key`` counts
    rows beyond the first per complete key."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    *[F.count_if(broken).alias(name) for name, broken in rules])
    counts = {"duplicate_key": F.when(complete, F.col("n") - 1), **{name: F.col(name) for name, _ in rules}}
    totals = per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])
    pairs = [part for name in counts for part in (F.lit(name), F.col(name))]
    return (totals.select(F.stack(F.lit(len(counts)), *pairs).alias("rule", "violations"))
            .select(F.lit(table).alias("table_name"), "rule", "violations"))


def stored_constraint_audit(info: DataFrame, weekly: DataFrame, quality: DataFrame) -> DataFrame:
    """Violations per (table, rule) for the nine stored-table rules."""
    negative = F.lit(False)
    for m in MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    parts = [
        _rule_counts(info, "hospital_info", ["hospital_pk"], [
            ("state_too_long", F.length(F.rtrim("state")) > 2),
            ("null_key", F.col("hospital_pk").isNull())]),
        _rule_counts(weekly, "hospital_weekly", ["hospital_pk", "collection_week"], [
            ("negative_measure", negative),
            ("null_key", F.col("hospital_pk").isNull() | F.col("collection_week").isNull())]),
        _rule_counts(quality, "hospital_quality", ["hospital_pk", "update_time"], [
            ("nonpositive_rating", F.col("overall_quality_rating") <= 0),
            ("null_key", F.col("hospital_pk").isNull() | F.col("update_time").isNull())]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
