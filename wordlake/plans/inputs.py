"""Shared first steps of the jobs: read, stage and name the traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.operators.staging import name_languages, stage_traces, with_event_time
from wordlake.sources.tables import read_input


def raw_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "practice_traces")


def language_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "language_codes")


def named_cohort(spark: SparkSession, tables_dir: str, ui_language: str = "en") -> DataFrame:
    """Cohort rows with language names; deterministic (no row id), so Catalyst
    pushes the cohort filter into the Parquet scan and prunes unused columns."""
    staged = stage_traces(with_event_time(raw_traces(spark, tables_dir)), ui_language)
    return name_languages(staged, language_codes(spark, tables_dir))
