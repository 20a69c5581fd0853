"""The whole text pipeline over stored tables, with columns that its stages use names of."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import jobs


@pytest.fixture()
def corpus(spark, sf0001, scratch):
    """The small tables, the documents with columns whose names clash and a text that comes twice."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    again = docs.where("length(text) > 500").limit(1).withColumn("doc_id", F.lit(10**9).cast("long"))
    clashing = {name: F.lit("x") for name in ("good", "n_words", "place", "row", "document")}
    docs.union(again).withColumns(clashing).write.parquet(f"{scratch}/documents.parquet")
    os.symlink(f"{sf0001}/labels.parquet", f"{scratch}/labels.parquet")
    return scratch


def test_pipeline_packs_what_its_stages_keep(spark, corpus, tokenizer_dir):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, sizes = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = jobs.stored(stage(spark, kept, corpus), name)
        assert kept.columns == docs.columns
        sizes.append(kept.count())
    assert docs.count() > sizes[0] > sizes[1] >= sizes[2] == sizes[3] > 0
    packed = corpus_pipeline.run(spark, corpus)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in kept.select("doc_id").collect()}
    lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert lengths <= 4096
