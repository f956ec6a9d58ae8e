"""Lines that many documents share, removed from all but one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.llm.shared import NO_ID, ascii_lower, staged

#: What is stripped from both ends of a line: space and \t to \r.
BLANKS = " \t\n\x0b\x0c\r"


def _with_key(docs: DataFrame) -> DataFrame:
    """Rows with their text and a key that also tells repeated ids apart."""
    return docs.select(F.struct("*").alias("_row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"),
                       F.xxhash64("text").alias("_version"),
                       F.coalesce("text", F.lit("")).alias("_text"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                 blocks: int = 1024) -> DataFrame:
    """For each document that loses lines, the bitmap of those it keeps.

    Lines are compared stripped of blanks and with A-Z lower-cased. One of at
    least ``min_chars`` characters that is in at least ``min_docs`` documents
    stays only in the document with the largest id. The bitmap is compressed
    to runs: ``kept_runs`` lists the start and length of each stretch of kept
    lines, counted from 0.

    Line digests are dealt by range and sorted by document and position, and
    each first occurrence in a document is counted as the rows stream by. A
    line may be in a third of all documents: the ranges also split a digest,
    by ``blocks`` of documents, and only one row of each block meets the
    totals. Texts never move; digests do.
    """
    line = F.btrim("line", F.lit(BLANKS))
    lines = staged(
        _with_key(docs).select("_id", "_version", F.split("_text", "\n").alias("lines"))
        .select("_id", "_version", F.size("lines").alias("n_lines"),
                F.posexplode("lines").alias("position", "line"))
        .where(F.char_length(line) >= min_chars)
        .select("_id", "_version", "n_lines", "position",
                F.unhex(F.md5(ascii_lower(line))).alias("digest")), "line-digests")

    lines = (lines.withColumn("block", F.pmod(F.xxhash64("_id"), F.lit(blocks)))
             .repartitionByRange("digest", "block")
             .sortWithinPartitions("digest", "block", F.desc("_id"), "position"))
    before = F.lag("_id").over(
        Window.partitionBy("digest", "block").orderBy(F.desc("_id"), "position"))
    parts = (lines.withColumn("first", F.when(before.eqNullSafe(F.col("_id")), 0).otherwise(1))
             .groupBy("digest", "block")
             .agg(F.sum("first").alias("n_docs"), F.max("_id").alias("keeper")))
    shared = (parts.groupBy("digest")
              .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("digest", "keeper"))
    dropped = (lines.join(parts.select("digest", "block").join(shared, "digest"), ["digest", "block"])
               .where(F.col("_id") < F.col("keeper"))
               .groupBy("_id", "_version", "n_lines")
               .agg(F.array_sort(F.collect_set("position")).alias("gone")))
    starts = F.concat(F.array(F.lit(0)), F.transform("gone", lambda p: p + 1))
    ends = F.concat(F.col("gone"), F.array("n_lines"))
    runs = F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e - s).alias("length")))
    return dropped.select("_id", "_version", F.size("gone").alias("n_dropped"),
                          F.filter(runs, lambda r: r.length > 0).alias("kept_runs"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` marks as repeated.

    All columns stay, and ``n_lines`` (before) and ``n_dropped`` are added; an
    input column of such a name is replaced. Texts are split at ``\\n``, and
    the lines that stay are joined by it. A null text is one empty line and
    stays null. Rows that repeat an id count as one document.
    """
    runs = keep_bitmaps(docs, min_chars, min_docs).hint("shuffle_hash")
    lines = F.split("_text", "\n")
    kept = F.flatten(F.transform("kept_runs", lambda r: F.slice(lines, r.start + 1, r.length)))
    text = F.when(F.col("kept_runs").isNull(), F.col("_row.text")).otherwise(F.array_join(kept, "\n"))
    return _with_key(docs).join(runs, ["_id", "_version"], "left").select(
        *[text.alias("text") if c == "text" else F.col("_row")[c].alias(c)
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
