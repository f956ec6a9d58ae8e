"""Packed sequences: every token once, nothing padded. Texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bedwatch.llm.byte_words import byte_words
from bedwatch.llm.packing import RANKS, make_plan, pack_documents, pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(rows, window):
    """``rows``: sequence, offset and length of all pieces."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    short = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end == window or end < window and end & (end - 1) == 0
        short += [end] if end < window else []
    assert len(short) == len(set(short))
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_tail(seed):
    rng = np.random.default_rng(seed)
    window = [64, 100, 256][seed % 3]
    lengths = [rng.integers(1, 3 * window, 4000), np.minimum(rng.geometric(0.1, 5000), 3 * window),
               np.full(999, 77), np.array([1]), rng.integers(window - 5, window, 500), np.zeros(0, int)][seed]
    tail = lengths % window
    plan = make_plan(np.bincount(tail, minlength=window))
    ranks = np.array([np.count_nonzero(tail[:i] == t) for i, t in enumerate(tail)], int)
    whole = lengths // window
    found = pieces(plan, lengths, ranks, np.cumsum(whole) - whole)
    check_sequences(zip(found["sequence_id"], found["offset"], found["length"]), window)
    for row, length in enumerate(lengths):
        mine = found["row"] == row
        parts = sorted(zip(found["start"][mine], found["length"][mine]))
        assert [s for s, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert sum(n for _, n in parts) == length


def test_few_tails_are_cut():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 2048, 200_000), minlength=2048)
    plan = make_plan(histogram)
    stream = plan.first[plan.each == 0]
    cut = sum(int(histogram[f // RANKS]) - f % RANKS for f in stream.tolist())
    assert cut < 0.1 * histogram.sum()


def test_packed_documents(spark):
    rng = random.Random(1)
    words = ["The", "naïve", "it's", "  ", "\n", "世界", "x", ",", "<|endoftext|>", "12.5", " ", "a"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(rng.choice([0, 3, 20, 90, 400])), "a", 1) for i in range(200)]
    rows += rows[:3] + [(None, None, None, None), (7, "other", "b", 2), (8, "a" * 3000, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)
    packed = pack_documents(docs, TOKENIZER, end_id=1, window=128)
    found = packed.collect()
    check_sequences([(r.sequence_id, r.offset, r["length"]) for r in found], 128)
    coder = Tokenizer.from_file(TOKENIZER)
    documents, want = defaultdict(list), defaultdict(list)
    for doc_id, value, *_ in rows:
        want[doc_id].append(coder.encode(value or "", add_special_tokens=False).ids + [1])
    for r in found:
        assert len(r.ids) == r["length"]
        documents[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for doc_id, texts in want.items():
        if len(texts) == 1:
            parts = sorted(documents[doc_id])
            assert sum((ids for _, ids, _ in parts), []) == texts[0] and {n for *_, n in parts} == {len(texts[0])}
        assert sum(len(ids) for _, ids, _ in documents[doc_id]) == sum(map(len, texts))
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, TOKENIZER, end_id=1, with_ids=False).collect() == []


def test_words_of_byte_tokenizers():
    """Random mixes of what could go wrong between words."""
    with open(TOKENIZER, encoding="utf-8") as file:
        words, coder = byte_words(file.read()), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(2)
    parts = ["a", "É", "é", "1", "'s", "'", "'ll", "t", "<|endoftext|>", "<|", "|>", " ", "  ", "\n", "\t", " ",
             " ", "　", "\x85", " ", ".", ",", "(", "世", "\x1c", "\x00", "I'm", "-", "²", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(20_000)]
    ids, counts = words.texts(pa.array([None, *texts]))
    assert counts[0] == 0
    for text, found in zip(texts, np.split(ids, np.cumsum(counts[1:])[:-1])):
        assert found.tolist() == coder.encode(text, add_special_tokens=False).ids
