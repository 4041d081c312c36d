"""A corpus pipeline from raw documents to token counts.

Each stage takes the documents that the one before it kept, written as Parquet and read again. All but
the last return the columns of the documents; the last returns each remaining document's encoding.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from heatwatch.llm.components import stored
from heatwatch.llm.decontamination import without_benchmark_copies
from heatwatch.llm.jaccard_join import keep_one_of_each_group
from heatwatch.llm.line_quality import keep_good_documents, trained_field
from heatwatch.llm.prefix_encoding import encoding_digests
from heatwatch.llm.repeated_passages import text_without_repeats
from heatwatch.llm.vocabulary import read_vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are mostly boilerplate."""
    return keep_good_documents(docs, trained_field(spark, data_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents that have nothing else."""
    return text_without_repeats(docs)


def benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_copies(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count of each remaining document, with digests of its ids and of the text decoded from them."""
    return encoding_digests(docs, read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark copies", benchmark_copies),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
