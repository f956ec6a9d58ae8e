"""Benchmark passages in documents, by a prefix-filtered join of shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from bedwatch.llm.shared import NO_ID, ascii_lower, staged
from bedwatch.llm.word_hashes import hash_words, shingles
from bedwatch.llm.word_ids import slices

WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
SHINGLE = 3
TABLE_BITS = 22


class KeySet:
    """Quick membership of many hashes in a sorted set."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[keys & np.uint64((1 << TABLE_BITS) - 1)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` of those that are keys."""
        at = np.flatnonzero(self.table[hashes & np.uint64((1 << TABLE_BITS) - 1)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        return at[self.keys[place] == hashes[at]]


def _broadcast_keys(df: DataFrame, column: str) -> Broadcast:
    """The different values of a column of a block's windows: a bounded set."""
    values = np.array([r[0] for r in df.select(column).distinct().collect()], np.int64)
    return df.sparkSession.sparkContext.broadcast(np.sort(values.view(np.uint64)))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of each item, or all words of a shorter
    one: ``item_id``, ``window`` (words joined by spaces) and ``n_words``."""
    words = F.regexp_extract_all(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (benchmark.where(F.col("item_id").isNotNull()).select("item_id", words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("n_words")))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """The shingles of each window, with the offset of their first word."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column("window"))
            sizes = np.diff(words.bounds)
            for size in range(1, SHINGLE + 1):
                keys, first = shingles(words, size)
                row = np.searchsorted(words.bounds, first, "right") - 1
                fits = np.minimum(sizes[row], SHINGLE) == size
                keys, first, row = keys[fits], first[fits], row[fits]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("window").take(pa.array(row)), batch.column("n_words").take(pa.array(row)),
                     pa.array(first - words.bounds[row], pa.int32()), pa.array(keys.view(np.int64))],
                    ["window", "n_words", "offset", "key"])

    return windows.mapInArrow(cut, "window string, n_words int, offset int, key long")


def _shingle_counts(docs: DataFrame, keys: Broadcast) -> DataFrame:
    """How often each key occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KeySet(keys.value)
        totals = np.zeros(len(known.keys), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                for size in range(1, SHINGLE + 1):
                    hashes, _ = shingles(words, size)
                    hashes = hashes[known.find(hashes)]
                    totals += np.bincount(np.searchsorted(known.keys, hashes), minlength=len(totals))
        there = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.keys[there].view(np.int64)), pa.array(totals[there])], ["key", "times"])

    return (docs.select("text").mapInArrow(count, "key long, times long")
            .groupBy("key").agg(F.sum("times").alias("times")))


def _candidates(docs: DataFrame, keys: Broadcast, window: int) -> DataFrame:
    """All documents with their number of words and where keys occur, with
    the words around that a window could cover."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KeySet(keys.value)
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                found = [[] for _ in range(part.num_rows)]
                for size in range(1, SHINGLE + 1):
                    hashes, first = shingles(words, size)
                    at = known.find(hashes)
                    rows = np.searchsorted(words.bounds, first[at], "right") - 1
                    for key, place, row in zip(hashes[at].view(np.int64).tolist(), first[at].tolist(),
                                               rows.tolist(), strict=True):
                        low = max(int(words.bounds[row]), place - window + 1)
                        high = min(int(words.bounds[row + 1]), place + window)
                        found[row].append({"key": key, "place": place - int(words.bounds[row]),
                                           "before": place - low, "around": words.text(low, high)})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("version"),
                     pa.array(np.diff(words.bounds)), pa.array(found, found_type)],
                    ["doc_id", "version", "n_words", "found"])

    found_type = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int32()),
                                     ("before", pa.int32()), ("around", pa.string())]))
    return docs.mapInArrow(find, "doc_id long, version long, n_words long, found "
                                 "array<struct<key:bigint,place:int,before:int,around:string>>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_windows: int = 200_000) -> DataFrame:
    """The result of ``contaminated_versions`` without the texts' hashes."""
    return contaminated_versions(docs, benchmark, window, block_windows).drop("version")


def contaminated_versions(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                          block_windows: int = 200_000) -> DataFrame:
    """The words of each document that lie in a passage of a benchmark item.

    A passage is any ``window`` words of an item in a row, or all words of a
    shorter item. A document can only hold it if it holds each of its
    shingles, so the rarest one in the whole corpus is enough to look for:
    documents are searched for these keys alone, and every place found is
    compared word by word, at the offset that the key has in the passage and
    within the bounds of the document. Benchmarks of more than
    ``block_windows`` different passages are handled in blocks of that size,
    so what travels to all tasks is bounded.

    Returns for each row of ``docs``: ``doc_id``, ``version`` (a hash of the
    text), ``n_words``, ``n_hit`` (words in passages), ``item_ids`` (items found, sorted as text) and
    ``contaminated``. A null text has no words, and items without an id or a
    text are skipped.
    """
    items = staged(benchmark_windows(benchmark, window), "benchmark-windows")
    windows = items.select("window", "n_words").distinct()
    blocks = max(1, -(-windows.count() // block_windows))
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    rows, hits = None, []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        cut = staged(_window_shingles(own), "window-shingles")
        times = F.coalesce("times", F.lit(0))
        keys = staged(
            cut.join(_shingle_counts(docs, _broadcast_keys(cut, "key")), "key", "left")
            .groupBy("window", "n_words").agg(F.min(F.struct(times.alias("times"), "key", "offset")).alias("rare"))
            .where(F.col("rare.times") > 0)
            .select("window", F.col("n_words").alias("size"), "rare.key", "rare.offset"), "window-keys")
        found = staged(_candidates(docs, _broadcast_keys(keys, "key"), window), "candidates")
        rows = found.select("doc_id", "version", "n_words") if rows is None else rows
        first = F.col("before") - F.col("offset")
        around = F.slice(F.split("around", " "), first + 1, F.col("size"))
        hits.append(found.select("doc_id", "version", F.inline("found"))
                    .join(F.broadcast(keys), "key")
                    .where((first >= 0) & (F.array_join(around, " ") == F.col("window")))
                    .select("doc_id", "version", "window", (F.col("place") - F.col("offset")).alias("start"),
                            (F.col("place") - F.col("offset") + F.col("size")).alias("stop")))
    key = [F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), "version"]
    hits = staged(reduce(DataFrame.unionByName, hits).select(*key, "window", "start", "stop").distinct(), "hits")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a.words + F.greatest(s.stop - F.greatest(s.start, a.end), F.lit(0))).alias("words"),
                              F.greatest(a.end, s.stop).alias("end")))["words"]
    spans = hits.groupBy("_id", "version").agg(covered.alias("n_hit"))
    found_items = (hits.select("_id", "version", "window").distinct()
                   .join(items.select("window", "item_id").distinct(), "window")
                   .groupBy("_id", "version")
                   .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (rows.select("doc_id", "n_words", *key)
            .join(spans.join(found_items, ["_id", "version"]), ["_id", "version"], "left")
            .select("doc_id", "version", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    (n_hit > 0).alias("contaminated")))
