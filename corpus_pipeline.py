"""A corpus made ready for training: documents in a known language, without
repeated lines, near duplicates and benchmark passages, as piece ids.

Each stage is a function of the session, the documents that the stage before
has kept, and the folder of tables. All but the last return the columns of
the documents that they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bedwatch.llm import contamination, languages, near_copies, repeated_lines, sentence_pieces
from bedwatch.llm.queries import held_out, tokenizer_file
from bedwatch.llm.shared import NO_ID, staged
from bedwatch.sources.tables import read_table

#: Documents go if less of their words than this are in any one language. Texts
#: in a language that no document teaches, or of random letters, mostly score
#: 0.34 to 0.43.
LEAST_SCORE = 0.45

KEY = ["_id", "_version"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as one column, with their id and a hash of the text."""
    return docs.select(F.struct("*").alias("_row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"),
                       F.xxhash64("text").alias("_version"))


def _keys(found: DataFrame) -> DataFrame:
    return found.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("version").alias("_version")).distinct()


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the texts in ``rejected``, which has ``doc_id`` and
    ``version``. Other texts stay under the same id, or without one."""
    return _keyed(docs).join(_keys(rejected), KEY, "left_anti").select("_row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with words, most of them in one of the learned languages."""
    model = languages.fit_languages(docs.where(~held_out()))
    found = languages.identify_languages(docs, model)
    unclear = (F.col("lang_pred") == languages.UNKNOWN) | (F.col("score") < LEAST_SCORE)
    return _without(docs, found.where(unclear))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that a later one repeats."""
    kept = repeated_lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Of rows that repeat
    both id and text, one stays."""
    copies = near_copies.near_copies(docs).where(~F.col("kept"))
    return (_keyed(docs).join(_keys(copies), KEY, "left_anti")
            .groupBy(*KEY).agg(F.first("_row").alias("_row")).select("_row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = contamination.contaminated_versions(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, with the text that they decode to."""
    return sentence_pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("languages", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``. What a stage returns
    is written to the shared folder and read again by the next one."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
