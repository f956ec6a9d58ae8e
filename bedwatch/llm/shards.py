"""Weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def rendezvous(key: str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for ``key``.

    Every shard draws a number from the key and its own index, scaled by its
    weight, and the highest draw wins. A shard more takes only the rows that
    it wins itself; all others stay where they are.
    """
    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11)
        share = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((F.lit(-float(weight)) / F.log(share)).alias("score"), F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.greatest(*[draw(i, w) for i, w in enumerate(weights)])["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float],
                  blocks: int = 4096) -> DataFrame:
    """``rows`` with their ``shard``, ``slot`` and ``grown_shard``.

    The shard depends on ``key`` and the weights alone. Slots number the rows
    of a shard from 0 without gaps. A shard holds far more rows than a task
    should, so the rows of each of ``blocks`` blocks are numbered by
    themselves, after those of the blocks before. ``grown_shard`` is the
    shard if there were one more, of average weight. A null key is a key like
    any other; rows that repeat a key share its shard, in slots of their own.
    """
    grown = [*weights, sum(weights) / len(weights)]
    placed = rows.withColumns({
        "shard": rendezvous(key, weights), "grown_shard": rendezvous(key, grown),
        "_block": F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks))})
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row for each shard and block at most, whatever the number of rows.
    starts = (placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    number = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key))
    return (placed.withColumn("_number", number).join(starts, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_number") - 1)
            .drop("_block", "_number", "_start"))


def write_shards(rows: DataFrame, path: str, key: str, weights: Sequence[float],
                 files_per_shard: int = 16) -> None:
    """Write ``rows`` as Parquet, one folder ``shard=N`` for each shard."""
    placed = rows.withColumn("shard", rendezvous(key, weights))
    part = F.pmod(F.xxhash64(F.col(key), F.lit("file")), F.lit(files_per_shard))
    (placed.repartition(len(weights) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))


def document_shards(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Shard, slot, size and checksum of every document, by its id.

    ``size`` is the text's UTF-8 length plus 8 bytes for the id, and
    ``text_crc32`` its checksum; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", weights).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
