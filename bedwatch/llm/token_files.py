"""Token ids of a corpus in files, compressed by an asymmetric numeral system.

A token file is a Parquet file with one row for each *chunk*: the documents
that follow one another in id order until they hold enough tokens. Columns:

- ``part``, ``chunk``: place of the chunk in the corpus;
- ``doc_ids``, ``lengths``: its documents and their numbers of tokens;
- ``symbols``, ``frequencies``: the frequency table that all its blocks share,
  as little-endian unsigned 32-bit numbers that add up to ``2 ** SCALE``;
- ``blocks``: independent blocks of at most ``BLOCK_TOKENS`` tokens, each with
  its ``n_tokens``, the ``crc32`` of its ids, its checkpoint ``states`` and the
  coded ``words``. Any block can be decoded by itself.

The tokens of a block are dealt to interleaved coders, one for each state:
coder *i* takes the tokens *i*, *i + n*, *i + 2n* and so on. All coders write
to one stream, in the order in which decoding needs the words.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bedwatch.llm.word_ids import WordIds, binary_rows, slices

#: Bits of a frequency table; tables hold at most ``2 ** SCALE`` different ids.
SCALE = 20
BLOCK_TOKENS, CODERS, CHUNK_TOKENS = 1 << 19, 2048, 1 << 20
LOW = np.uint64(1 << 32)
FILE_SCHEMA = ("part int, chunk int, doc_ids array<bigint>, lengths array<bigint>, symbols binary, "
               "frequencies binary, blocks array<struct<n_tokens:int, crc32:bigint, states:binary, words:binary>>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ids and their frequencies, scaled to add up to 2 ** SCALE."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    spare = (1 << SCALE) - len(symbols)  # every id gets one at least
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} different ids")
    shares = counts * spare // counts.sum()
    shares[np.argmax(counts)] += spare - shares.sum()
    return symbols.astype(np.uint32), (shares + 1).astype(np.uint32)


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and words for tokens given by their places in the table."""
    f = frequencies.astype(np.uint64)
    below = np.cumsum(f) - f
    coders = min(CODERS, len(places))
    states, steps = np.full(coders, LOW), []
    scale, rest, word = np.uint64(SCALE), np.uint64(64 - SCALE), np.uint64(32)
    for start in reversed(range(0, len(places), coders)):
        at = places[start:start + coders]
        x, share = states[:len(at)], f[at]
        full = (x >> rest) >= share
        steps.append(x[full].astype(np.uint32))
        x = np.where(full, x >> word, x)
        whole = x // share
        states[:len(at)] = (whole << scale) + (x - whole * share) + below[at]
    return states, np.concatenate([*reversed(steps)]) if steps else np.zeros(0, np.uint32)


def decode_block(n_tokens: int, states: np.ndarray, words: np.ndarray,
                 frequencies: np.ndarray) -> np.ndarray:
    """The places in the table of a block's tokens."""
    f = frequencies.astype(np.uint64)
    below = np.cumsum(f) - f
    place_of = np.repeat(np.arange(len(f)), frequencies)
    states, places, read = states.copy(), np.empty(n_tokens, np.int64), 0
    scale, mask, word = np.uint64(SCALE), np.uint64((1 << SCALE) - 1), np.uint64(32)
    for start in range(0, n_tokens, max(1, len(states))):
        x = states[:n_tokens - start]
        slot = x & mask
        at = place_of[slot]
        places[start:start + len(at)] = at
        x = f[at] * (x >> scale) + slot - below[at]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << word) | words[read:read + len(low)]
        read += len(low)
        states[:len(at)] = x
    return places


def _coded_chunk(part: int, chunk: int, doc_ids: list, lengths: np.ndarray, ids: np.ndarray) -> dict:
    symbols, frequencies = frequency_table(ids)
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    blocks = []
    for start in range(0, len(ids), BLOCK_TOKENS):
        block = ids[start:start + BLOCK_TOKENS]
        states, words = encode_block(place[block], frequencies)
        blocks.append({"n_tokens": len(block), "crc32": zlib.crc32(block.astype("<u4").tobytes()),
                       "states": states.tobytes(), "words": words.tobytes()})
    return {"part": part, "chunk": chunk, "doc_ids": doc_ids, "lengths": lengths.tolist(),
            "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(), "blocks": blocks}


def _decoded_chunk(row: dict) -> np.ndarray:
    symbols, frequencies = (np.frombuffer(row[c], np.uint32) for c in ("symbols", "frequencies"))
    result = []
    for block in row["blocks"]:
        ids = symbols[decode_block(block["n_tokens"], np.frombuffer(block["states"], np.uint64),
                                   np.frombuffer(block["words"], np.uint32), frequencies)]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"damaged block in chunk {row['chunk']} of part {row['part']}")
        result.append(ids)
    return np.concatenate(result)


def whole_letters() -> str:
    """A pattern for letters that are still one letter after normalising and
    lower-casing. Others end in a mark, which may join the punctuation after it."""
    apart = (c for c in map(chr, range(0x30000)) if c.isalpha() and len(unicodedata.normalize("NFC", c).lower()) > 1)
    return rf"[^\PL{''.join(apart)}]"


@lru_cache(maxsize=1)
def tokenizer_words(tokenizer: str) -> WordIds:
    """The word encoder of a tokenizer, given as its JSON text. A worker keeps
    it, with the words that it knows, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    coder = Tokenizer.from_str(tokenizer)
    special = "".join(t.content for t in coder.get_added_tokens_decoder().values())
    marks = "".join(c for c in string.punctuation if c not in special)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in coder.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    return WordIds(encode, limit=800_000, cut=rf"({whole_letters()})([{re.escape(marks)}])")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of all texts to ``path``, in ascending id order.

    The tokenizer must drop white space, and join nothing across it or from a
    letter to a punctuation mark, so that words can be encoded one by one.
    ``end_id`` follows each document. A null text is empty; a null id comes
    first; rows that repeat an id follow one another. An empty table gives files
    without rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = tokenizer_words(tokenizer.value), TaskContext.get().partitionId()
        held, number = [], 0

        def chunk_row() -> pa.RecordBatch:
            doc_ids, lengths, ids = zip(*held, strict=True)
            row = _coded_chunk(part, number, sum(doc_ids, []), np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for piece in slices(batch):
                ids, counts = words.texts(piece.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((piece.column("doc_id").to_pylist(), counts + 1, ids))
                if sum(len(h[2]) for h in held) >= CHUNK_TOKENS:
                    yield chunk_row()
                    held, number = [], number + 1
        if held:
            yield chunk_row()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    schema = to_arrow_schema(_parse_datatype_string(FILE_SCHEMA))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(coded, FILE_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the token files below ``path``.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` as little-endian unsigned
    32-bit numbers, and the place of the document for ``with_starts``: its
    ``part`` and ``chunk``, and the tokens ``before`` it in that chunk.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(lengths), pa.int32()),
                    "chunk": pa.array([row["chunk"]] * len(lengths), pa.int32()),
                    "before": pa.array(np.cumsum(lengths) - lengths),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(lengths),
                    "ids": binary_rows(_decoded_chunk(row), lengths)})

    return spark.read.schema(FILE_SCHEMA).parquet(path).mapInArrow(
        decoded, "part int, chunk int, before long, doc_id long, n_tokens long, ids binary")


def with_starts(tokens: DataFrame, path: str) -> DataFrame:
    """Rows of ``read_tokens`` with ``start``: the tokens of all documents
    before each. Rows move for this, so select what is needed of ``ids``
    first."""
    sizes = tokens.sparkSession.read.schema(FILE_SCHEMA).parquet(path).select(
        "part", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One row for each part: as many as the writing job had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = sizes.select("part", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("chunk_start"))
    start = F.col("part_start") + F.col("chunk_start") + F.col("before")
    return (tokens.join(chunks.join(parts, "part").hint("shuffle_hash"), ["part", "chunk"])
            .withColumn("start", start).drop("part", "chunk", "before", "part_start", "chunk_start"))
