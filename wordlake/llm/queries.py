"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.llm.contamination import contamination
from wordlake.llm.line_duplicates import without_duplicate_lines
from wordlake.llm.main_text import main_texts
from wordlake.llm.near_duplicates import near_duplicates
from wordlake.llm.privacy import PATTERNS, find_personal_data
from wordlake.llm.quality_model import quality_scores
from wordlake.llm.quality_rules import quality_rules
from wordlake.llm.secrets import find_secrets
from wordlake.llm.shards import shards
from wordlake.llm.spans import count_of, written
from wordlake.llm.tokens import token_digests
from wordlake.llm.toxicity import toxicity_scores


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), shingle=4)


def documents_without_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' texts without lines that repeat an earlier one."""
    return without_duplicate_lines(table(spark, folder, "documents").select("doc_id", "text"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    scores = quality_scores(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return scores.select("doc_id", "held_out", "score", "predicted")


def document_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scores = toxicity_scores(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return scores.select("doc_id", "held_out", "score", "predicted")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of each document's tokens, and the hash of the text they decode to."""
    return token_digests(table(spark, folder, "documents"), vocabulary_file())


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based verdict on each document."""
    return quality_rules(table(spark, folder, "documents"))


def _span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of the given kinds, a hash of their places, and the places of all spans."""
    own = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(written(own), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return _span_digest(find_secrets(table(spark, folder, "documents")), ["assign", "access", "hex"])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, and the terms that disclose it."""
    return _span_digest(find_personal_data(table(spark, folder, "documents")), list(PATTERNS))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    return main_texts(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document belongs to."""
    return shards(table(spark, folder, "documents"))
