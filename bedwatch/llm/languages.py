"""Languages of single words and whole texts, by a linear-chain conditional
random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from bedwatch.llm.word_ids import ranges, slices

UNKNOWN = "und"
#: Weight rows for hashed features. The first is always 0, for "no feature".
BUCKETS = 1 << 16
LONGEST_GRAM = 4
#: Words in a chain. Longer texts are several chains.
CHAIN = 64
FIRST, LAST = 2, 3  # stand for the edges of a word


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # features x languages
    transitions: np.ndarray  # languages x languages


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Codes of all words of ``texts``, the number of words of each text, and
    the word that each code stands for: lower-cased letters only."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = pc.dictionary_encode(split.flatten())
    letters = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{M}]+", "")
    letters = pc.if_else(pc.match_substring_regex(letters, r"\p{L}"), letters, "")
    return coded.indices.to_numpy(), np.diff(split.offsets.to_numpy()), letters.to_pylist()


def word_features(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed features of each word, and where each word starts in them.

    There is one array for the n-grams of each length, with the edges of the
    word as characters, so that prefixes and suffixes differ from what stands
    inside, and one for the whole word. Features of a word stand next to each
    other; places where none begins hold 0.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    chars = np.full(sizes.sum() + LONGEST_GRAM, FIRST, np.uint64)
    chars[ranges(starts + 1, sizes - 2)] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = starts + sizes
    chars[ends - 1] = LAST
    left = np.repeat(ends, sizes) - np.arange(sizes.sum())  # characters up to the end of the word
    factor, total, grams = np.uint64(0x9E3779B97F4A7C15), np.zeros(len(left), np.uint64), []

    def bucket(x: np.ndarray) -> np.ndarray:
        return (((x ^ (x >> np.uint64(29))) * factor) >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1) + 1

    for n in range(LONGEST_GRAM):
        total = (total + chars[n:n + len(left)] + np.uint64(1)) * factor
        grams.append(np.where(left > n, bucket(total), 0))
    sums = np.add.reduceat(total * (np.arange(len(left)) - np.repeat(starts, sizes) + 1).astype(np.uint64), starts) \
        if len(words) else np.zeros(0, np.uint64)
    whole = np.zeros(len(left), np.int64)
    whole[starts] = bucket(sums)
    return [*grams, whole], starts


def emissions(model: LanguageModel, words: list[str]) -> np.ndarray:
    """How well each word fits each language; 0 for words without letters."""
    if not words:
        return np.zeros((0, len(model.languages)))
    grams, starts = word_features(words)
    total = sum(np.add.reduceat(model.weights[g], starts, axis=0) for g in grams)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.where(lengths[:, None] > 0, total / np.sqrt(lengths + 1)[:, None], 0)


def forward_backward(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of each language at each word of many chains.

    ``scores`` is steps x chains x languages; ``there`` tells which words
    exist, and chains end at the first that doesn't. With ``pairs`` the
    expected number of transitions is returned too.
    """
    move = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        now = (forward[t - 1] @ move) * local[t]
        forward[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(local) - 2, -1, -1):
        now = (backward[t + 1] * local[t + 1]) @ move.T
        backward[t] = np.where(there[t + 1][:, None], now / now.sum(axis=1, keepdims=True), 1)
    result = forward * backward
    result /= result.sum(axis=2, keepdims=True)
    if not pairs:
        return result, None
    joint = forward[:-1, :, :, None] * move * (local[1:] * backward[1:])[:, :, None, :]
    return result, (joint / joint.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def fit(texts: list[str], languages: list[str], n_chains: int = 2000, rounds: int = 60,
        seed: int = 7) -> LanguageModel:
    """Fit a model to texts whose language is known.

    Real texts switch between languages, labelled ones hardly do. So chains
    are put together from stretches of 4 to 40 words of different texts, and
    the transitions are learned from these. The likelihood is climbed by
    gradient steps that shrink for each weight as it moves.
    """
    names = sorted(set(languages))
    model = LanguageModel(names, np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names))))
    codes, counts, words = split_words(pa.array(texts, pa.string()))
    if len(names) < 2 or not len(codes):
        return model
    random = np.random.default_rng(seed)
    label = np.array([names.index(x) for x in languages])
    label_of = np.repeat(label, counts)
    ends = np.cumsum(counts)
    usable = [np.flatnonzero((label == i) & (counts > 0)) for i in range(len(names))]
    usable = [u for u in usable if len(u)]
    size = n_chains * CHAIN
    picked, total = [], 0
    while total < size:
        text = random.choice(usable[random.integers(len(usable))])
        length = min(int(random.integers(4, 41)), counts[text])
        start = ends[text] - counts[text] + random.integers(counts[text] - length + 1)
        picked.append(np.arange(start, start + length))
        total += length
    picked = np.concatenate(picked)[:size].reshape(n_chains, CHAIN).T
    gold, chain = label_of[picked], codes[picked]
    used, chain = np.unique(chain, return_inverse=True)
    chain = chain.reshape(CHAIN, n_chains)
    words = [words[i] for i in used]
    grams, starts = word_features(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sizes = np.diff(np.append(starts, len(grams[0])))
    wanted = np.eye(len(names))[gold]
    moves = np.einsum("tni,tnj->ij", wanted[:-1], wanted[1:])
    there = np.ones(chain.shape, bool)
    moved, moved_transitions = np.full(model.weights.shape, 1e-6), np.full(model.transitions.shape, 1e-6)
    for _ in range(rounds):
        found, expected = forward_backward(emissions(model, words)[chain], there, model.transitions, pairs=True)
        off = (wanted - found).reshape(-1, len(names))
        slope = np.zeros_like(model.weights)
        for i in range(len(names)):
            word = np.bincount(chain.ravel(), off[:, i], len(words)) * (lengths > 0) / np.sqrt(lengths + 1)
            spread = np.repeat(word, sizes)
            for g in grams:
                slope[:, i] += np.bincount(g, spread, BUCKETS)
        slope = slope / n_chains - 1e-5 * model.weights
        slope[0] = 0
        turn = (moves - expected) / n_chains - 1e-3 * model.transitions
        moved += slope ** 2
        moved_transitions += turn ** 2
        model.weights += 0.3 * slope / np.sqrt(moved)
        model.transitions += 0.3 * turn / np.sqrt(moved_transitions)
    return model


def fit_languages(labelled: DataFrame, texts_per_language: int = 300, chars: int = 20_000) -> LanguageModel:
    """Fit a model to a bounded sample of rows with ``text`` and ``lang``.

    At most ``texts_per_language`` texts of each language are read, and
    ``chars`` characters of each; only these reach the driver.
    """
    order = Window.partitionBy("lang").orderBy("order")
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("lang", F.substring("text", 1, chars).alias("text"), F.xxhash64("text").alias("order"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
              .orderBy("lang", "place").select("text", "lang").collect())
    return fit([r.text for r in sample], [r.lang for r in sample])


def label_texts(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, pa.Array]:
    """Language and score of each text, and its stretches of one language."""
    codes, counts, words = split_words(texts)
    lettered = np.fromiter(map(len, words), np.int64, len(words))[codes] > 0
    text = np.repeat(np.arange(len(counts)), counts)[lettered]
    place = ranges(np.zeros(len(counts), np.int64), counts)[lettered]
    codes = codes[lettered]
    sizes = np.bincount(text, minlength=len(counts))
    chance = np.zeros((len(codes), len(model.languages)), np.float32)
    if len(codes):
        chains = -(-sizes // CHAIN)
        step = ranges(np.zeros(len(sizes), np.int64), sizes)
        chain = np.repeat(np.cumsum(chains) - chains, sizes) + step // CHAIN
        table = np.zeros((CHAIN, int(chains.sum())), np.int64)
        there = np.zeros(table.shape, bool)
        table[step % CHAIN, chain], there[step % CHAIN, chain] = codes, True
        scores = emissions(model, words).astype(np.float32)[table]
        chance = forward_backward(scores, there, model.transitions.astype(np.float32))[0][step % CHAIN, chain]
    sums = np.stack([np.bincount(text, chance[:, i], len(counts)) for i in range(len(model.languages))], axis=1)
    best = sums.argmax(axis=1)
    score = np.clip(sums.max(axis=1) / np.maximum(sizes, 1), 0, 1)
    names = [model.languages[i] if n else UNKNOWN for i, n in zip(best, sizes, strict=True)]

    spoken = chance.argmax(axis=1)
    new = np.flatnonzero((np.diff(spoken, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    stretches = pa.StructArray.from_arrays(
        [pa.array(model.languages, pa.string()).take(pa.array(spoken[new])), pa.array(place[new].astype(np.int32))],
        ["lang", "first_word"])
    offsets = np.searchsorted(text[new], np.arange(len(counts) + 1)).astype(np.int32)
    return names, score, pa.ListArray.from_arrays(pa.array(offsets), stretches)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text, from the languages of its words.

    Returns for each row ``doc_id``, ``version`` (a hash of the text),
    ``lang_pred`` (the language with the highest expected number of words),
    ``score`` (its share of the words, 0 to 1) and ``stretches``: where the
    language changes, as ``lang`` and ``first_word``, counting what white space
    separates from 0. A text that is null or has no letter is ``und`` with
    score 0. Languages come from the texts that the model has learned, of which
    there must be one at least.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    if not model.languages:
        return docs.select("doc_id", "version", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,first_word:int>>").alias("stretches"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=4_000_000):
                names, score, stretches = label_texts(shared.value, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("version"), pa.array(names, pa.string()),
                     pa.array(score.astype(float)), stretches],
                    ["doc_id", "version", "lang_pred", "score", "stretches"])

    return docs.mapInArrow(labelled, "doc_id long, version long, lang_pred string, score double, "
                                     "stretches array<struct<lang:string,first_word:int>>")
