"""Cleans a corpus of documents for training a language model, in five stages.

Each stage takes a session, the documents that the stage before has kept and the
folder of source tables, and returns a DataFrame. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.llm import stages
from martlens.session import fresh_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_copies", stages.keep_one_of_near_copies),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.cut_benchmark_passages),
    ("tokens", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, sf_dir, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
