"""Quality checks and audits, computed from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.operators import quality as Q
from wordlake.operators.staging import enrich_traces
from wordlake.plans.inputs import raw_traces
from wordlake.sources.manifests import manifest_file_ids as file_ids
from wordlake.sources.tables import read_input


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The base rows as the load makes them (fresh row ids), before any cohort filter.
    return enrich_traces(raw_traces(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(_base(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique(_base(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_gate(_base(spark, tables_dir))


def trace_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.trace_consistency_checks(raw_traces(spark, tables_dir))


def duplicate_trace_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_trace_groups(raw_traces(spark, tables_dir))


def dominant_users(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    return Q.dominant_users(raw_traces(spark, tables_dir), min_share)


def table_freshness(spark: SparkSession, tables_dir: str, required: list[str] | None = None) -> DataFrame:
    return Q.table_freshness(spark, read_input(spark, tables_dir, "storage_listing"), required)


def manifest_file_ids(spark: SparkSession, tables_dir: str, suffix: str = ".csv.gz") -> DataFrame:
    return file_ids(read_input(spark, tables_dir, "dataset_manifests"), suffix)
