"""Phrases whose words stand together far more often than by chance.

Every run of words gets a Rabin-Karp fingerprint from running sums of a
polynomial. Fingerprints are counted first, by number of words, and a run is
only counted if all shorter runs in it are frequent. Texts of phrases are made
last and for frequent ones alone, where each occurrence is compared with the
words that its fingerprint stands for. A collision can therefore cost time, but
never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.llm.shared import staged
from bedwatch.llm.word_hashes import Words, hash_words, mix, powers
from bedwatch.llm.word_ids import ranges, slices
from bedwatch.operators.topk import top_k_per_group

#: Characters that no phrase reaches across, and those between words.
BREAKS, BLANKS = ".,;:!?\n\x0b\x0c\r", " \t"
SLICE_BYTES = 500_000
#: Runs or phrases that a task gathers before it sends their counts.
HELD = 300_000
#: Bits of a fingerprint that are counted. Two phrases that agree in them can only
#: be counted in vain.
COUNTED_BITS = 40
#: Frequent fingerprints are passed on as a map of 2 ** CELL_BITS bits (8 MB).
#: The more of it is full, the fewer rare phrases it keeps from being counted.
CELL_BITS = 26
#: Counts below 10 ** 15 are multiplied exactly in decimals of 38 digits.
COUNT = "decimal(15,0)"

_BREAK = np.isin(np.arange(256), list(BREAKS.encode()))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), list(BLANKS.encode()))


class Runs:
    """Runs of words in a slice of documents (``text``, ``lang``, ``seed``)."""

    def __init__(self, part: pa.RecordBatch, hash_bits: int):
        self.words: Words = hash_words(part.column("text"), _IN_WORD)
        self.shift = np.uint64(64 - hash_bits)
        self.hashes = self.words.hashes >> self.shift
        self.row = np.repeat(np.arange(part.num_rows), np.diff(self.words.bounds))
        self.piece = np.cumsum(_BREAK[self.words.data])[self.words.starts] + self.row
        self.seed = part.column("seed").to_numpy().view(np.uint64)[self.row]
        up, self.down = powers(len(self.hashes))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.hashes + np.uint64(1)) * up)])

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the run of ``size`` words from each word on: its fingerprint, and
        whether it stays within a piece of the text."""
        count = max(0, len(self.hashes) - size + 1)
        total = (self.sums[size:] - self.sums[:count]) * self.down[:count]
        whole = self.piece[:count] == self.piece[size - 1:size - 1 + count]
        return mix(total + mix(self.seed[:count] + np.uint64(size))) >> self.shift << self.shift, whole

    def frequent(self, size: int, maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The same, without runs that hold a part which ``maps`` lacks."""
        found, whole = self.fingerprints(size)
        for shorter, cells in enumerate(maps, 1):
            part = _marked(cells, self.fingerprints(shorter)[0])
            for i in range(size - shorter + 1):
                whole = whole & part[i:i + len(whole)]
        return found, whole

    def word_numbers(self) -> np.ndarray:
        """A number for each word, equal for equal words only."""
        words = self.words
        _, first, group = np.unique(self.hashes, return_index=True, return_inverse=True)
        model, sizes = first[group], words.ends - words.starts
        if np.array_equal(sizes, sizes[model]):
            here, there = (words.data[ranges(words.starts[i], sizes)] for i in (slice(None), model))
            if np.array_equal(here, there):
                return group
        texts = [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)]
        return pa.array(texts).dictionary_encode().indices.to_numpy()


def _marked(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cell = fingerprints >> np.uint64(64 - CELL_BITS)
    return (cells[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)


def _cell_map(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each cell that holds one of the fingerprints. The rows that
    come back are words of 64 bits, so their number has a fixed limit."""
    cell = F.shiftright("fingerprint", COUNTED_BITS - CELL_BITS)
    found = (fingerprints.select(cell.alias("cell"))
             .groupBy(F.shiftright("cell", 6).alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")).toArrow())
    cells = np.zeros(1 << CELL_BITS - 6, np.int64)
    cells[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return cells.view(np.uint64)


def _counted(fingerprints: list[np.ndarray]) -> pa.RecordBatch:
    found, times = np.unique(np.concatenate(fingerprints) >> np.uint64(64 - COUNTED_BITS), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["fingerprint", "times"])


def _frequent_map(docs: DataFrame, size: int, maps: list, min_count: int, hash_bits: int) -> np.ndarray:
    """Where the fingerprints of frequent runs of ``size`` words lie."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                found, whole = Runs(part, hash_bits).frequent(size, [m.value for m in maps])
                held.append(found[whole])
                n += len(held[-1])
                if n > HELD:
                    yield _counted(held)
                    held, n = [], 0
            pa.default_memory_pool().release_unused()  # workers live on and would keep it
        if held:
            yield _counted(held)

    return _cell_map(docs.mapInArrow(count, "fingerprint long, times long").groupBy("fingerprint")
                     .agg(F.sum("times").alias("times")).where(F.col("times") >= min_count))


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, hash_bits: int = 64) -> DataFrame:
    """Counts of all phrases of up to ``max_words`` words that occur
    ``min_count`` times in a language, and of all its words.

    Returns ``lang``, ``phrase`` (words joined by a space; empty in the row that
    counts all words), ``n_words`` and ``times``. See ``find_collocations``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    maps = []
    for size in range(1, max_words + 1):
        maps.append(docs.sparkSession.sparkContext.broadcast(
            _frequent_map(docs, size, maps, min_count, hash_bits)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                held += _phrases(Runs(part, hash_bits), part.column("lang"), [m.value for m in maps])
                if sum(h.num_rows for h in held) > HELD:
                    held = _added_up(held)
                    if held[0].num_rows > HELD / 2:
                        yield from held
                        held = []
            pa.default_memory_pool().release_unused()
        if held:
            yield from _added_up(held)

    counts = (docs.mapInArrow(spell, "key string, times long").groupBy("key").agg(F.sum("times").alias("times"))
              .select(F.substring_index("key", "\n", -1).alias("phrase"), "key", "times"))
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ", -1)))
    return (counts.where((F.col("times") >= min_count) | (F.col("phrase") == ""))
            .select(F.expr("left(key, length(key) - length(phrase) - 1)").alias("lang"), "phrase",
                    n_words.alias("n_words"), "times"))


def _groups(fingerprints: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the size of each group of places that agree in all
    ``columns``. Those with one fingerprint do, unless it has a collision."""
    _, first, group, times = np.unique(fingerprints, return_index=True, return_inverse=True, return_counts=True)
    if not all(np.array_equal(c, c[first[group]]) for c in columns):
        _, first, times = np.unique(np.stack(columns), axis=1, return_index=True, return_counts=True)
    return first, times


def _phrases(runs: Runs, lang: pa.Array, maps: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of some documents with their counts, and an empty one
    for each language that counts its words."""
    numbers, lang = runs.word_numbers(), lang.dictionary_encode()
    lang_of = lang.indices.to_numpy()[runs.row]
    totals = np.bincount(lang_of, minlength=len(lang.dictionary))
    yield _phrase_rows(lang.dictionary, pa.array([""] * len(totals), pa.string()), totals)
    for size, cells in enumerate(maps, 1):
        found, whole = runs.fingerprints(size)
        at = np.flatnonzero(whole & _marked(cells, found))
        first, times = _groups(found[at], [lang_of[at], *(numbers[at + i] for i in range(size))])
        yield _phrase_rows(lang.dictionary.take(pa.array(lang_of[at[first]])), _spelled(runs.words, at[first], size), times)


def _spelled(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """Runs of ``size`` words from ``first`` on as texts, with single spaces."""
    word = first[:, None] + np.arange(size)
    lengths = words.ends[word] - words.starts[word]
    lengths[:, :-1] += 1  # with the character that follows, which becomes a space
    text = words.data[ranges(words.starts[word].ravel(), lengths.ravel())]
    ends = np.cumsum(lengths).reshape(-1, size)
    text[ends[:, :-1].ravel() - 1] = ord(" ")
    offsets = np.concatenate([[0], ends[:, -1]]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def _phrase_rows(lang: pa.Array, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    """Counts by language and phrase in one text, which is less to shuffle. No
    phrase holds the line end between the two."""
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, phrases, "\n"), pa.array(times)],
                                      ["key", "times"])


def _added_up(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each key, in order: neighbours then begin alike, which
    compresses far better in the shuffle."""
    table = pa.Table.from_batches(rows).group_by("key", use_threads=False).aggregate([("times", "sum")])
    return table.rename_columns(["key", "times"]).sort_by("key").combine_chunks().to_batches()


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000,
                      absorbed: float = 0.5, hash_bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong
    together.

    Texts (A-Z lower-cased) are cut into pieces at punctuation marks and line
    ends, and these into words at spaces and tabs. A phrase has 2 to
    ``max_words`` words and occurs ``min_count`` times at least. It is cut in
    two where that gives the lowest score, a million times its count squared
    over the product of both parts' counts, rounded down; of equal cuts the
    first counts. A phrase is left out if a longer one that holds it has at
    least the share ``absorbed`` of its count.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the parts, the number ``n`` of all words of the language,
    and ``score``. Phrases of equal score rank by count, then by their bytes. A
    null language is ``und``, a null text is empty, and repeated rows all
    count. ``hash_bits`` shortens the fingerprints for tests of collisions.
    """
    counts = staged(count_phrases(docs, max_words, min_count, hash_bits), "phrases")
    phrases = counts.where("n_words > 0").select("lang", "phrase", "times")
    words = counts.where("n_words > 1").withColumn("words", F.split("phrase", " ", -1))

    cuts = words.select("lang", "phrase", "words", "n_words", F.col("times").alias("a"),
                        F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(count)),
                         ["lang", side])
    score = F.expr(f"cast(1000000 as decimal(7,0)) * (cast(a as {COUNT}) * cast(a as {COUNT}))"
                   f" div (cast(l as {COUNT}) * cast(r as {COUNT}))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    size = F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size")
    inner = words.where("n_words > 2").select("lang", "words", "n_words", "times", size)
    inner = inner.select("lang", "words", "times", "size", F.explode(
        F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("start"))
    longer = (inner.select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    free = F.col("longer").isNull() | (100 * F.col("longer") < round(100 * absorbed) * F.col("a"))

    order = [F.desc("best.score"), F.desc("a"), F.col("phrase")]
    totals = counts.where("n_words = 0").select("lang", F.col("times").alias("n"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(free)
    return (top_k_per_group(kept, ["lang"], order, top, spread_by="phrase").join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n",
                    "best.score"))
