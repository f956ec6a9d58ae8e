"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bedwatch.llm.shared import attach, staged


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For edges ``u``-``v``, link each ``v`` to the smallest neighbour of
    ``u`` (``u`` itself counts)."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select("u", F.least("u", "least").alias("least"))
    return attach(edges, least, "u", "v").select("u", "v", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``u`` and ``v``).

    Two steps alternate until nothing changes: each node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are. In the end
    every node is linked to the smallest node of its component, which names
    it. Returns ``node`` and ``component``.
    """
    edges = staged(links.where(F.col("u") != F.col("v"))
                   .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        large = staged(large, "links")
        met = _to_smallest(large)
        small = (met.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(met.select("u", F.col("least").alias("v")))
                 .where(F.col("u") != F.col("v")).distinct())
        edges = staged(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    names = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return names.unionByName(names.select(F.col("component").alias("node"), "component").distinct())
