"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm import jobs
from orderflow.llm.storage import stored
from orderflow.sources.tables import read_table

STAGES = [
    ("quality_classifier", jobs.keep_good),
    ("exact_dedup", jobs.keep_distinct),
    ("simhash_near_dedup", jobs.keep_dissimilar),
    ("substring_dedup", jobs.cut_repeats),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass the stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
