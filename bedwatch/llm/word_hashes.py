"""64-bit hashes of the words and shingles of many texts at once.

A word is a run of ASCII letters and digits and of all characters beyond
ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly; no two become equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FACTOR = 0x2545F4914F6CDD1D
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    result = np.full(count, base & (1 << 64) - 1, np.uint64)
    result[:1] = 1
    return np.multiply.accumulate(result)


STEP = 1 << 12
SMALL, SMALL_INVERSE = _powers(FACTOR, STEP), _powers(INVERSE, STEP)


@dataclass
class Words:
    """Words of some texts: ``bounds`` has the first word of each text, and
    the number of words at the end; ``starts`` and ``ends`` are bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text(self, first: int, last: int) -> str:
        """The words from ``first`` to before ``last``, joined by spaces."""
        return " ".join(self.data[a:b].tobytes().decode() for a, b in
                        zip(self.starts[first:last], self.ends[first:last], strict=True))


def hash_words(texts: pa.Array, in_word: np.ndarray = IN_WORD) -> Words:
    """Words of ``texts`` and their hashes; a null has none. ``in_word`` tells
    for each byte whether it is part of words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = LOWER[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    opens, closes = inside.copy(), inside[:-1].copy()
    opens[1:] &= ~inside[:-1]
    closes &= ~inside[1:]
    edges = offsets[:-1]
    opens[edges] |= inside[edges]  # texts stand one after another without a gap
    edges = offsets[1:][offsets[1:] > 0] - 1
    closes[edges] |= inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1

    # Polynomials over the bytes, from running sums; the inverse power then
    # makes the hash independent of where a word stands.
    blocks = len(data) // STEP + 1
    powers = np.multiply.outer(_powers(pow(FACTOR, STEP, 1 << 64), blocks), SMALL).ravel()[:len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers, out=sums[1:])
    back = _powers(pow(INVERSE, STEP, 1 << 64), blocks)[starts // STEP] * SMALL_INVERSE[starts % STEP]
    return Words(data, starts, ends, mix((sums[ends] - sums[starts]) * back),
                 np.searchsorted(starts, offsets))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash's base and of its inverse."""
    blocks = count // STEP + 1
    return tuple(np.multiply.outer(_powers(pow(base, STEP, 1 << 64), blocks), small).ravel()[:count]
                 for base, small in ((FACTOR, SMALL), (INVERSE, SMALL_INVERSE)))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first word
    of each."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(FACTOR) + words.hashes[i:i + count]
    whole = np.ones(count + size - 1, bool)
    for bound in range(1, size):  # none may reach into the next text
        at = words.bounds[1:-1] - bound
        whole[at[at >= 0]] = False
    first = np.flatnonzero(whole[:count])
    return mix(total[first]), first
