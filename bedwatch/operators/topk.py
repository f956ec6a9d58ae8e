"""Top-k rows per group without sending a whole group to one task.

A plain ``row_number()`` window partitioned by the group sorts every row of a
group in one task; with few groups (one per week) and many rows per group that
is the bottleneck. Here each group is first split into ``buckets`` sub-groups
by a hash of a tie-break column, the top ``k`` of every sub-group are kept,
and only those ``k * buckets`` rows per group are ranked again. Both rankings
use the same total order, so the result equals the one-step ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread_by: str | None = None,
                    buckets: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (which must be
    a total order), numbered from 1 in ``rank_col``."""
    if spread_by is not None and buckets > 1:
        salt = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
        sub = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("_sub_rank", F.row_number().over(sub)).where(
            F.col("_sub_rank") <= k).drop("_sub_rank")
    ranked = df.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)
