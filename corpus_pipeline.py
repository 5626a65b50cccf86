"""Turn the documents table into packed training sequences.

Each stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet and read back as the next stage's documents, so a stage can be repeated
alone and a lost worker never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.llm.decontamination import drop_benchmark_text
from costlens.llm.line_dedup import dedup_lines
from costlens.llm.packing import default_tokenizer, pack
from costlens.llm.quality import keep_good_documents
from costlens.llm.simhash import drop_near_duplicates
from costlens.runtime import materialize


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many documents repeat."""
    return dedup_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain benchmark questions."""
    return drop_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
