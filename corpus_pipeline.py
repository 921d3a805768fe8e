"""Prepares a document corpus for training: filters, deduplicates, decontaminates and packs it.

The stages run in this order, each over everything the one before has kept:

1. toxicity: documents scored as toxic go.
2. repeated lines: lines shared by many documents go, the documents stay.
3. near duplicates: one document of each group stays.
4. benchmark leaks: documents that hold a benchmark item go.
5. packing: what is left becomes full training windows.

``run`` writes each stage's result to the shared folder and reads it back, so a lost
executor costs one stage's tasks and never the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketmood.llm import decontamination, near_duplicates, packing, repeated_lines, toxicity
from marketmood.session import work_dir
from marketmood.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeated_lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
