"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bedwatch.llm import (
    chats, collocations, contamination, exact_copies, languages, near_copies, packing, repeated_lines,
    sentence_pieces, shards, token_files, urls, whitening)
from bedwatch.session import shared_dir
from bedwatch.sources.tables import read_table

N_SHARDS = 24
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document and the one that stays."""
    return near_copies.near_copies(read_table(spark, folder, "documents")).drop("version")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document, by its id, which no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit_languages(docs.where(~held_out()))
    return languages.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "stretches")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and the digest of the remaining text."""
    docs = read_table(spark, folder, "documents")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def encode_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each text and the text they decode to, as digests."""
    coded = sentence_pieces.encode_pieces(
        read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that no longer one begins with."""
    return chats.render_chats(read_table(spark, folder, "conversations"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document, read from token files."""
    path = f"{shared_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read_table(spark, folder, "documents"), path,
                             tokenizer_file("word_bpe_49k.json"), end_id=2)
    read = token_files.read_tokens(spark, path)
    digests = read.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(digests, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document and the row that stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = contamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among equal shards."""
    return shards.document_shards(read_table(spark, folder, "documents"), [1.0] * N_SHARDS)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of each page."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two and three words that belong together, by language."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the 32 main directions, with variance one."""
    points = whitening.fixed_point(read_table(spark, folder, "embeddings"), "embedding", scale=64, offset=1_000_000)
    return whitening.whiten(points)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  end_id=1, with_ids=False)
