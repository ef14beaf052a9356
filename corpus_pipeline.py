"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. Rejected
documents go, personal data is masked, and the last stage returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import benchmark_leaks, bpe, personal_data, quality, similar_texts
from ledgerline.llm.frames import stored


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality filter rejects."""
    return quality.good_documents(spark, docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar_texts.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    encoded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), keep=["doc_id", "source", "lang"])
    return encoded.withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
