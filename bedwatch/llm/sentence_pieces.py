"""SentencePiece BPE: texts to piece ids and back, in vectorised merge rounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from bedwatch.llm.word_ids import WordIds, binary_rows, ranges, slices

SPACE = "▁"
NORMAL, BYTE = 1, 6
NO_RANK = np.iinfo(np.int64).max


class PieceCoder:
    """Encodes and decodes with a BPE model that has byte fallback.

    Ids equal those of the sentencepiece library for models that neither
    normalise texts nor join pieces across a space, which is checked here.
    """

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        if (proto.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("only BPE models that keep texts as they are can be used")
        self.bos, self.eos = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece reaches across a space")
        self.byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == BYTE], np.int64)
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.space = pieces[SPACE]
        self._load_surfaces(proto)
        self._load_merges(pieces, np.array([p.score for p in proto.pieces]))
        self.runs: dict[int, np.ndarray] = {}
        self.pieces = pieces
        self.words = WordIds(self._encode_words)

    def _load_surfaces(self, proto) -> None:
        """The bytes that each id stands for, in one array."""
        surfaces = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == NORMAL:
                surfaces[i] = p.piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([value])
        self.surface_counts = np.array([len(s) for s in surfaces], np.int64)
        self.surface_starts = np.cumsum(self.surface_counts) - self.surface_counts
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)

    def _load_merges(self, pieces: dict[str, int], scores: np.ndarray) -> None:
        """Every pair of pieces that joins to a piece, with the rank of that.

        A pair of rank r is merged everywhere at once. That equals one merge
        after another unless the new piece joins a neighbour with a rank that
        is as good or better; such pieces are ``hasty`` and merge singly.
        """
        self.chars = np.full(0x110000, -1, np.int64)
        order = {s: r for r, s in enumerate(sorted({scores[i] for i in pieces.values()}, reverse=True))}
        pairs, self.hasty = [], np.zeros(len(scores), bool)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
            if set(piece) == {SPACE}:
                continue  # runs of spaces: see _join_spaces
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, order[scores[i]], i))
                    for half in (left, right):
                        self.hasty[half] |= scores[i] >= scores[half]
        pairs.sort()
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(pairs, np.int64).T.copy()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and what it joins to."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK), self.pair_ids[at]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each follow a space, by merge rounds.

        All symbols of all words stand in one array. In each round every word
        finds its best-ranked pair and merges it wherever it occurs, from the
        left; words in which nothing joins any more leave.
        """
        texts = [SPACE + w for w in words]
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, texts), np.int64, len(words)))
        symbols = self.chars[points]
        symbols = np.where(symbols < 0, -1 - points.astype(np.int64), symbols)  # no piece: bytes, later
        done_word, done_symbol = [], []
        ranks, joined = self._pairs_of(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            active = np.repeat(best != NO_RANK, lengths)
            if not active.all():
                done_word.append(word[~active])
                done_symbol.append(symbols[~active])
                symbols, word, ranks, joined = symbols[active], word[active], ranks[active], joined[active]
                best, lengths = best[best != NO_RANK], lengths[best != NO_RANK]
                if not len(symbols):
                    break
            merge = np.flatnonzero(ranks == np.repeat(best, lengths))
            merge = merge[self._allowed(merge, word[merge], joined[merge])]
            symbols[merge] = joined[merge]
            keep = np.ones(len(symbols), bool)
            keep[merge + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merge] = True
            changed[np.maximum(merge - 1, 0)] = True
            changed[np.maximum(merge - 2, 0)] = True  # its right neighbour may have gone
            symbols, word, ranks, joined, changed = (
                a[keep] for a in (symbols, word, ranks, joined, changed))
            self._update(symbols, word, ranks, joined, np.flatnonzero(changed))
        word, symbols = np.concatenate([[], *done_word]).astype(np.int64), np.concatenate([[], *done_symbol]).astype(np.int64)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _pairs_of(self, symbols, word):
        ranks, joined = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        self._update(symbols, word, ranks, joined, np.arange(len(symbols)))
        return ranks, joined

    def _update(self, symbols, word, ranks, joined, at) -> None:
        """Rank anew the pairs that start at the positions ``at``."""
        ranks[at] = NO_RANK
        at = at[at < len(symbols) - 1]
        at = at[(word[at] == word[at + 1]) & (symbols[at] >= 0) & (symbols[at + 1] >= 0)]
        ranks[at], joined[at] = self._ranks(symbols[at], symbols[at + 1])

    def _allowed(self, merge, word, joined) -> np.ndarray:
        """Which merges of a round take place: of overlapping ones every
        second from the left, and only the first of a word for hasty pieces
        and where different pairs share the best rank."""
        new_word = np.concatenate([[True], word[1:] != word[:-1]])
        apart = np.concatenate([[True], np.diff(merge) > 1]) | new_word
        chain = np.flatnonzero(apart)
        place = np.arange(len(merge)) - np.repeat(chain, np.diff(np.append(chain, len(merge))))
        starts = np.flatnonzero(new_word)
        lengths = np.diff(np.append(starts, len(merge)))
        mixed = np.minimum.reduceat(joined, starts) != np.maximum.reduceat(joined, starts)
        single = np.repeat(mixed | self.hasty[joined[starts]], lengths)
        return np.where(single, new_word, place % 2 == 0)

    def _with_bytes(self, symbols, word, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their bytes."""
        odd = np.flatnonzero(symbols < 0)
        if len(odd):
            coded = [chr(-1 - s).encode("utf-8", "surrogatepass") for s in symbols[odd]]
            size = np.ones(len(symbols), np.int64)
            size[odd] = [len(c) for c in coded]
            at = ranges((np.cumsum(size) - size)[odd], size[odd])
            symbols, word = np.repeat(symbols, size), np.repeat(word, size)
            symbols[at] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return symbols.astype(np.uint32), np.bincount(word, minlength=n_words)

    def _spaces(self, count: int) -> np.ndarray:
        """Ids of a run of spaces. Their pieces all rank last and equal, so
        the first symbol grows as long as it can, then the next one does."""
        if count not in self.runs:
            sizes = [1] * count
            at = 0
            while at < len(sizes) - 1:
                if SPACE * (sizes[at] + sizes[at + 1]) in self.pieces:
                    sizes[at] += sizes.pop(at + 1)
                    at = max(at - 1, 0)
                else:
                    at += 1
            self.runs[count] = np.array([self.pieces[SPACE * n] for n in sizes], np.uint32)
        return self.runs[count]

    def _join_spaces(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join single spaces that follow one another within a text."""
        text = np.repeat(np.arange(len(counts)), counts)
        alone = ids == self.space
        follows = alone[1:] & alone[:-1] & (text[1:] == text[:-1])
        if not follows.any():
            return ids, counts
        edges = np.diff(np.concatenate([[0], follows.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        parts, before = [], 0
        counts = counts.copy()
        longest = max(n for n in range(1, 64) if SPACE * n in self.pieces)
        for a, b in zip(first, last, strict=True):
            whole, rest = divmod(b - a + 1, longest)
            run = np.concatenate([np.repeat(self._spaces(longest), whole), self._spaces(rest)])
            parts += [ids[before:a], run]
            before = b + 1
            counts[text[a]] += len(run) - (b - a + 1)
        return np.concatenate([*parts, ids[before:]]), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each between a begin and an end id, and how many."""
        plain = pa.compute.replace_substring(pa.compute.fill_null(texts, ""), SPACE, " ")
        ids, counts = self.words.texts(plain)
        empty = pa.compute.equal(plain, "").to_numpy(zero_copy_only=False)
        if empty.any():  # an empty text has no pieces, not even a space
            ids = ids[~np.repeat(empty, counts)]
            counts = np.where(empty, 0, counts)
        ids, counts = self._join_spaces(ids, counts)
        ends = np.cumsum(counts + 2)
        result = np.empty(ends[-1] if len(ends) else 0, np.uint32)
        result[ends - counts - 2], result[ends - 1] = self.bos, self.eos
        result[ranges(ends - counts - 1, counts)] = ids
        return result, counts + 2

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, and how many. The space that encoding
        puts before each text is taken away."""
        sizes = self.surface_counts[ids]
        text = self.surfaces[ranges(self.surface_starts[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        lengths, starts = np.diff(bounds), bounds[:-1]
        led = starts[lengths > 0]
        led = led[text[led] == ord(" ")]
        keep = np.ones(len(text), bool)
        keep[led] = False
        return text[keep], lengths - np.isin(starts, led) * (lengths > 0)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every text, and the text that they decode to.

    ``ids`` holds little-endian unsigned 32-bit numbers with the begin and end
    id; ``decoded`` is read from these ids. Returns ``doc_id``, ``ids`` and
    ``decoded`` for each row. A null text counts as empty. ``model_path`` must
    be readable where the job is started; its bytes travel with the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        for batch in batches:
            for part in slices(batch):
                ids, counts = coder.encode(part.column("text"))
                text, lengths = coder.decode(ids, counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), binary_rows(ids, counts),
                     binary_rows(text, lengths).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, ids binary, decoded string")
