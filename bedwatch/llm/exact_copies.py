"""Exact duplicates, found by merging runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bedwatch.llm.shared import ascii_lower, staged


def exact_copies(docs: DataFrame, fan_in: int = 16, levels: int = 3) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Documents are dealt by id into ``fan_in ** levels`` runs. A run holds each
    of its digests once, with the largest id and the number of rows. In every
    round ``fan_in`` neighbouring runs merge into one, keeping the largest id
    of equal digests, until one run is left. The answer then travels the same
    tree back down to the rows. So no step meets more than ``fan_in`` rows of
    a digest, or those of one run, even if a third of all rows are copies.
    SHA-256 digests are checked together with the length of the text.

    Returns for each input row ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts
    as empty. A null id is smaller than all others. Rows that repeat an id
    count one by one and share its verdict.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = staged(docs.select(
        "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(fan_in ** levels)).alias("run"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("length")),
        "text-digests")

    key = ["run", "digest", "length"]
    runs = [rows.groupBy(key).agg(F.max("doc_id").alias("keep_id"),
                                  F.count(F.lit(1)).alias("group_size"))]
    upper = F.floor(F.col("run") / fan_in).alias("run")
    for _ in range(levels):
        runs.append(runs[-1].select(upper, "digest", "length", "keep_id", "group_size")
                    .groupBy(key).agg(F.max("keep_id").alias("keep_id"),
                                      F.sum("group_size").alias("group_size")))
    answer = runs.pop()
    while runs:
        lower = runs.pop().select(F.col("run").alias("lower_run"), upper, "digest", "length")
        answer = lower.join(answer, key).select(
            F.col("lower_run").alias("run"), "digest", "length", "keep_id", "group_size")
    return rows.join(answer, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
