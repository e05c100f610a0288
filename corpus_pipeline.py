"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir), works on all that the one before it
kept and returns what goes on. ``run`` writes each result to the shared folder
and reads it again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontamination, near_copies, packing, personal_data, toxicity
from blotter.llm.encoding import tokenizer_file
from blotter.session import job_folder
from blotter.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its runs of five words."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_passages(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in sequences of 2048 tokens."""
    return packing.packed_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
