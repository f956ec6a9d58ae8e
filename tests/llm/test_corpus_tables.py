"""Queries on the shared test tables, and the pipeline's stages."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from bedwatch.llm import queries
from bedwatch.sources.tables import read_table


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.identify_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id")
    right = found.where("held_out and lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, odd), name)
        assert docs.columns == columns
        assert 0.9 * before < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, odd).count() == before


def test_pipeline_rejects_texts_and_not_all_that_share_their_id(spark, odd):
    """The texts are made up for the test."""
    passage = read_table(spark, odd, "benchmark").where(F.length("text") > 100).orderBy("item_id").first().text
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    for doc_id in (None, 7):
        table = [text("good"), text("fine"), text("fine") + " more", text("same"), text("same"), passage]
        docs = spark.createDataFrame([(doc_id, t) for t in table], "doc_id long, text string")
        kept = [r.text for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, odd).collect()]
        assert len(kept) == 4 and {text("good"), text("same"), passage} < set(kept)
        kept = [r.text for r in corpus_pipeline.drop_contaminated(spark, docs, odd).collect()]
        assert sorted(kept) == sorted(table[:-1])


def test_pipeline_takes_an_empty_table(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, odd), name)
    assert docs.count() == 0
