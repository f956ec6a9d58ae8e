"""Token ids from byte-level tokenizers, with each different word encoded once."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bedwatch.llm.word_ids import WordIds, ranges

#: White space beyond ASCII, as UTF-8 bytes read as one number.
_WIDE_SPACES = np.array([int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace()])
#: Words that are encoded at once, and about how many a worker remembers.
AT_ONCE, REMEMBERED = 5_000, 250_000
_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space of several bytes ends right before each place."""
    last, code = np.zeros(len(at), bool), np.zeros(len(at), np.int64)
    for back in (1, 2, 3):
        code = code + (data[np.maximum(at - back, 0)].astype(np.int64) << 8 * (back - 1))
        last |= np.isin(code, _WIDE_SPACES)
    return last


class ByteWords:
    """Encodes texts word by word and remembers the words.

    The tokenizer must be byte-level, with the usual pattern that parts letters,
    digits, punctuation and white space and joins a single space to what
    follows. None of its tokens then reaches across the beginning of white
    space, or from a letter or digit to a punctuation mark, so texts are cut
    there. ``special`` are characters of special tokens, where no cut may fall.
    """

    def __init__(self, words: WordIds, special: str):
        self.words = words
        marks = [ord(c) for c in string.punctuation if c not in special]
        self.is_mark = np.isin(_BYTES, marks)
        self.is_plain = np.isin(_BYTES, [ord(c) for c in string.ascii_letters + string.digits])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and the number of ids of each. A
        null is an empty text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        if raw is None or bounds[0] == bounds[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]]
        edges = bounds - bounds[0]
        space = _IS_SPACE[data]
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        cut = cut[~_after_wide_space(data, cut)]
        marks = np.flatnonzero(self.is_mark[data[1:]] & self.is_plain[data[:-1]]) + 1
        begins = np.zeros(len(data) + 1, bool)
        begins[edges] = begins[cut] = begins[marks] = True
        starts = np.flatnonzero(begins)  # the last is the end of all texts
        coded = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [
            None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        first, counts, ids = self.words.find(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        counts = counts[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids[ranges(first[codes], counts)], np.diff(ends[np.searchsorted(starts, edges)])


@lru_cache(maxsize=1)
def byte_words(tokenizer: str) -> ByteWords:
    """The encoder of a tokenizer, given as its JSON text. A worker keeps it,
    with the words that it knows, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    coder = Tokenizer.from_str(tokenizer)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], np.zeros(len(words), np.int64)
        for i in range(0, len(words), AT_ONCE):  # the library's results take far more memory than their ids
            some = [e.ids for e in coder.encode_batch_fast(words[i:i + AT_ONCE], add_special_tokens=False)]
            counts[i:i + AT_ONCE] = list(map(len, some))
            ids.append(np.fromiter(chain.from_iterable(some), np.uint32))
        return np.concatenate(ids), counts

    special = "".join(t.content for t in coder.get_added_tokens_decoder().values())
    return ByteWords(WordIds(encode, limit=REMEMBERED), special)
