"""Documents packed into training sequences of equal length.

A document longer than a sequence fills whole ones first; what is left of it is
its *tail*. Tails are packed by their length alone. The histogram of lengths has
fewer entries than a sequence has tokens, however large the corpus: on it,
non-negative least squares finds how often to use each of many combinations of
lengths that fill a sequence exactly. Tails that no combination takes follow one
another and are cut where a sequence is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.llm.byte_words import byte_words
from bedwatch.llm.shared import staged
from bedwatch.llm.word_ids import binary_rows, ranges, slices

#: Lengths that are combined in threes; all are combined in twos.
COMMON = 64
SWEEPS = 40
SLICE_BYTES = 3_000_000
#: Places of one length are numbered below this.
RANKS = 1 << 48


def combinations(histogram: np.ndarray) -> np.ndarray:
    """Ways to fill a sequence with few lengths, as rows of three pairs: a
    length and how often it is used. ``histogram`` counts tails by length."""
    window = len(histogram)
    there = np.flatnonzero(histogram)
    several = window // there  # as many of one length as fit, and one more for the rest
    rest = window - several * there
    once = np.ones_like(there)
    found = [np.stack([there, several, rest, (rest > 0) * 1, 0 * there, 0 * there], 1),
             np.stack([there, once, window - there, once, 0 * there, 0 * there], 1)]
    common = np.sort(there[np.argsort(-histogram[there], kind="stable")[:COMMON]])
    a, b = (common[i] for i in np.triu_indices(len(common)))
    once = np.ones_like(a)
    found.append(np.stack([a, once, b, once, window - a - b, once], 1)[a + b < window])
    found = np.concatenate(found)
    used = found[:, 1::2] > 0
    usable = ((histogram[np.where(used, found[:, ::2], there[0] if len(there) else 0)] > 0) | ~used).all(axis=1)
    keys = np.sort(np.where(used, found[:, ::2] * window + found[:, 1::2], 0)[usable], axis=1)
    return found[usable][np.unique(keys, axis=0, return_index=True)[1]]


def least_squares(ways: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each way, not below zero, so that together they need
    about the tails that there are: one way after another takes its best value."""
    left, times = histogram.astype(float).tolist(), [0.0] * len(ways)
    rows = []
    for way in ways.tolist():
        need = {}
        for length, count in zip(way[::2], way[1::2], strict=True):
            if count:
                need[length] = need.get(length, 0) + count
        rows.append((tuple(need.items()), sum(c * c for c in need.values())))
    for _ in range(SWEEPS):
        for i, (need, square) in enumerate(rows):
            step = max(sum(left[length] * c for length, c in need) / square, -times[i])
            if step:
                times[i] += step
                for length, c in need:
                    left[length] -= step * c
    return np.array(times)


@dataclass
class Plan:
    """Where each tail goes, by its length and its rank among that length.

    ``first`` holds the first rank of each run of tails that are treated alike,
    with the length above it. A run fills ``each`` places in every sequence from
    ``sequence`` on, beginning at ``offset``. With no such places it belongs to
    the stream of remaining tails, in which it begins at ``offset``. Sequence
    ``stream + i`` holds that stream from ``edges[i]`` on."""

    window: int
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    stream: int
    full: int
    edges: np.ndarray

    @property
    def sequences(self) -> int:
        return self.stream + self.full + len(self.edges) - 1


def make_plan(histogram: np.ndarray) -> Plan:
    """Pack tails given by their counts; ``histogram[0]`` doesn't matter.

    The last tails of the stream don't fill a sequence. They are cut into
    sequences whose lengths are powers of two, so that none needs padding.
    """
    window, left = len(histogram), histogram.copy()
    left[0] = 0
    ways = combinations(left)
    times = least_squares(ways, left)
    runs, sequence, taken = [], 0, np.zeros(window, np.int64)
    for i in np.argsort(-times, kind="stable").tolist():
        parts = [(int(a), int(n)) for a, n in ways[i].reshape(-1, 2) if n]
        need = {}
        for length, count in parts:
            need[length] = need.get(length, 0) + count
        repeats = min(round(times[i]), *(int(left[length]) // n for length, n in need.items()))
        if repeats > 0:
            offset = 0
            for length, count in parts:
                runs.append((length * RANKS + int(taken[length]), count, sequence, offset))
                offset += length * count
                taken[length] += repeats * count
                left[length] -= repeats * count
            sequence += repeats
    position = 0
    for length in np.flatnonzero(left).tolist():
        runs.append((length * RANKS + int(taken[length]), 0, 0, position))
        position += length * int(left[length])
    full, rest = divmod(position, window)
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    edges = full * window + np.cumsum([0, *powers])
    first, each, start, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(window, first, each, start, offset, sequence, full, edges)


def _stream_sequence(plan: Plan, position: np.ndarray) -> np.ndarray:
    """Which sequence of the stream holds a position."""
    last = plan.full + np.searchsorted(plan.edges, position, "right") - 1
    return np.where(position < plan.full * plan.window, position // plan.window, last)


def _stream_start(plan: Plan, sequence: np.ndarray) -> np.ndarray:
    last = plan.edges[np.clip(sequence - plan.full, 0, len(plan.edges) - 1)]
    return np.where(sequence < plan.full, sequence * plan.window, last)


def pieces(plan: Plan, lengths: np.ndarray, ranks: np.ndarray, whole_before: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of documents: ``row``, ``start``, ``length``, ``sequence_id``
    and ``offset``. ``ranks`` are those of their tails among equal lengths, and
    ``whole_before`` the whole sequences of all documents before each."""
    window, row = plan.window, np.arange(len(lengths))
    whole, tail = lengths // window, lengths % window
    at = row.repeat(whole)
    i = ranges(0 * whole, whole)
    found = [(at, i * window, np.full(len(at), window), plan.sequences + whole_before[at] + i, 0 * at)]

    row = np.flatnonzero(tail)
    size, rank = tail[row], ranks[row]
    run = np.searchsorted(plan.first, size * RANKS + rank, "right") - 1
    rank = rank - plan.first[run] % RANKS
    each, offset = plan.each[run], plan.offset[run]
    fits = each > 0
    turn, place = np.divmod(rank[fits], each[fits])
    found.append((row[fits], (whole * window)[row[fits]], size[fits], plan.sequence[run[fits]] + turn,
                  offset[fits] + place * size[fits]))

    row, size = row[~fits], size[~fits]
    begin = offset[~fits] + rank[~fits] * size
    first = _stream_sequence(plan, begin)
    count = _stream_sequence(plan, begin + size - 1) - first + 1
    at, sequence = np.arange(len(row)).repeat(count), ranges(first, count)
    start = np.maximum(begin[at], _stream_start(plan, sequence))
    end = np.minimum((begin + size)[at], _stream_start(plan, sequence + 1))
    found.append((row[at], (whole * window)[row[at]] + start - begin[at], end - start, plan.stream + sequence,
                  start - _stream_start(plan, sequence)))
    return dict(zip(("row", "start", "length", "sequence_id", "offset"), map(np.concatenate, zip(*found)),
                    strict=True))


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Token ids of each document, with its place among those that the same
    task wrote: ``whole_before`` and the ``rank`` of its tail."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = byte_words(tokenizer.value), TaskContext.get().partitionId()
        seen, whole = np.zeros(window, np.int64), 0
        for batch in batches:
            for piece in slices(batch, size=SLICE_BYTES):
                ids, counts = words.texts(piece.column("text"))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                tail = counts % window
                order = np.argsort(tail, kind="stable")
                equal = np.bincount(tail, minlength=window)
                rank = np.empty(len(tail), np.int64)
                rank[order] = ranges(seen[equal > 0], equal[equal > 0])
                before = whole + np.cumsum(counts // window) - counts // window
                seen, whole = seen + equal, whole + int((counts // window).sum())
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(np.full(len(tail), part, np.int32)),
                    pa.array(tail.astype(np.int32)), pa.array(rank), pa.array(counts // window), pa.array(before),
                    binary_rows(ids.astype("<u4"), counts)],
                    ["doc_id", "part", "tail", "rank", "whole", "whole_before", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, tail int, rank long, whole long, whole_before long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048,
                   with_ids: bool = True) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``window``.

    ``end_id`` follows each document, so a null or empty text is that id alone.
    All sequences are full but for some of the last tokens, whose lengths are
    powers of two; none needs padding. Returns one row for each piece:
    ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32`` (unsigned
    checksum of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens`` (length of the document), ``sequence_id`` from 0, ``offset``
    in it and, unless ``with_ids`` is false, ``ids``. Rows that repeat an id are
    documents of their own. An empty table gives no rows.
    """
    tokens = staged(_tokenized(docs, tokenizer_path, end_id, window), "tokens")
    counts = staged(tokens.groupBy("part", "tail").agg(
        F.count(F.lit(1)).alias("n"), F.sum("whole").alias("whole")), "tails")
    totals = counts.groupBy("tail").agg(F.sum("n").alias("n")).toArrow()  # one row for each length
    histogram = np.zeros(window, np.int64)
    histogram[totals.column("tail").to_numpy()] = totals.column("n").to_numpy()
    plan = tokens.sparkSession.sparkContext.broadcast(make_plan(histogram))

    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part: as many as the writing job had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("whole").alias("whole")).select(
        "part", F.coalesce(F.sum("whole").over(before), F.lit(0)).alias("part_whole"))
    bases = staged(counts.select("part", "tail", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_rank"))
                   .join(parts, "part"), "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                ids = part.column("ids")
                ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1] // 4
                data = np.frombuffer(ids.buffers()[2], "<u4")
                found = pieces(plan.value, np.diff(ends).astype(np.int64), part.column("rank").to_numpy(),
                               part.column("whole_before").to_numpy())
                starts, row = ends[found["row"]] + found["start"], pa.array(found["row"])
                sums = [zlib.crc32(data[a:b]) for a, b in zip(starts.tolist(), (starts + found["length"]).tolist(),
                                                              strict=True)]
                columns = [part.column("doc_id").take(row), pa.array(found["start"]), pa.array(found["length"]),
                           pa.array(sums, pa.int64()), pa.array(np.diff(ends).astype(np.int64)).take(row),
                           pa.array(found["sequence_id"]), pa.array(found["offset"])]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(found["length"])]).astype(np.int32),
                        pa.array(data[ranges(starts, found["length"])].view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    placed = tokens.join(bases, ["part", "tail"]).select(
        "doc_id", "ids", (F.col("rank") + F.col("part_rank")).alias("rank"),
        (F.col("whole_before") + F.col("part_whole")).alias("whole_before"))
    return placed.mapInArrow(cut, ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names))
