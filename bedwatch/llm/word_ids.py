"""Token ids of whole texts, with each different word encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, whatever the size of
#: the batches that Spark sends.
SLICE_BYTES = 8_000_000


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` by the bytes of a text column; a long text stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class WordIds:
    """Encodes texts word by word and remembers the words.

    ``encode`` turns a list of words into all their ids, in one array, and
    the number of ids of each. Words are what stands between single spaces;
    the caller must know that no token reaches across one. ``cut`` may be a
    pattern of two groups between which no token reaches either. Words are
    then also cut there and at line ends, which leaves fewer different ones.
    At most about ``limit`` words are remembered, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 400_000, cut: str | None = None):
        self.encode, self.limit, self.cut = encode, limit, cut
        self.parts = WordIds(encode, limit) if cut else self
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, counts = self.encode(words)
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def _slots(self, words: list[str]) -> np.ndarray:
        """Where each word is remembered; new ones are encoded first."""
        if len(self.slots) > self.limit:
            self._forget()
        known = self.slots.get
        new = [w for w in words if known(w) is None]
        if new:
            self._learn(new)
        return np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word begin, how many they are, and all ids."""
        slots = self._slots(words)
        return self.starts[slots], self.counts[slots], self.ids

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and the number of ids of each.
        A null is an empty text; that is one empty word."""
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = pc.dictionary_encode(split.flatten())
        codes = coded.indices.to_numpy()
        if self.cut:
            apart = pc.replace_substring_regex(coded.dictionary, self.cut, r"\1 \2")
            ids, counts = self.parts.texts(pc.replace_substring(apart, "\n", " "))
            starts = np.cumsum(counts) - counts
        else:
            slots = self._slots(coded.dictionary.to_pylist())
            ids, starts, counts = self.ids, self.starts[slots], self.counts[slots]
        counts = counts[codes]
        ids = ids[ranges(starts[codes], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.diff(ends[offsets])


def binary_rows(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut an array of numbers into one binary value for each count."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * data.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
