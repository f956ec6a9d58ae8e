"""Collocations against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bedwatch.llm.collocations import find_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain(rows, max_words, min_count, top):
    """The same result from a dictionary of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in phrases.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and
                   any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, _, left, right = min(
                (10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def random_rows(seed):
    rng = random.Random(seed)
    words = ["New", "york", "café", "a", "b", "|", "世", "it's", "x-y", "\x00", "\xa0"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " \r\n"])
                           for _ in range(rng.randrange(60)))
    rows = [(i, text(), rng.choice(["en", "de", None, "und", ""]), "x", 1) for i in range(120)]
    return rows + rows[:5] + [(None, None, "fr", None, None), (1, "", None, None, None), (2, "a b " * 3000, "en", "", 0)]


@pytest.mark.parametrize("hash_bits", [64, 12, 3])
@pytest.mark.parametrize("max_words", [3, 4])
def test_same_as_plain_count(spark, hash_bits, max_words):
    rows = random_rows(max_words)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = find_collocations(docs, max_words=max_words, min_count=4, top=40, hash_bits=hash_bits)
    assert sorted(map(tuple, found.collect())) == plain(rows, max_words, 4, 40)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
