"""Helpers that several operators share: exact lower-casing, intermediate
tables and joins that no hot key can slow down."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Stands for a missing id in keys; below every real id.
NO_ID = -(2 ** 63)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and everything else as it is.

    ``lower`` does exactly this for texts of single-byte characters, and is
    many times faster than ``translate``.
    """
    single_bytes = F.octet_length(text) == F.char_length(text)
    return F.when(single_bytes, F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    The copy cuts the lineage and survives lost executors. Results are lazy
    and still read it, so it stays until the folder is emptied.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, facts: DataFrame, key: str, row_id: str,
           blocks: int = 1024) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key.

    A key may hold a large share of ``rows``. These are dealt into ``blocks``
    by ``row_id``; facts first join the distinct pairs of key and block, at
    most ``blocks`` of a key, and then the rows of each pair.
    """
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(row_id), F.lit(blocks)))
    placed = dealt.select(key, "_block").distinct().join(facts, key)
    return dealt.join(placed, [key, "_block"]).drop("_block")
