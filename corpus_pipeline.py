"""From raw documents to training tokens: each stage works on what its predecessor kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm.contamination import without_benchmark_passages
from wordlake.llm.line_duplicates import without_duplicate_lines
from wordlake.llm.near_duplicates import without_near_duplicates
from wordlake.llm.quality_model import without_low_quality
from wordlake.llm.queries import table, vocabulary_file
from wordlake.llm.tokens import encoded
from wordlake.session import checkpoint_root


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return without_low_quality(docs, table(spark, sf_dir, "labels"))


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier line of the corpus."""
    return _recounted(without_duplicate_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages they share with the benchmark."""
    return _recounted(without_benchmark_passages(docs, table(spark, sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encoded(docs, vocabulary_file())


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_duplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table.  Each result is written to the session's shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
