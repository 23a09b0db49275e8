"""Growth, learning curves and gaps, computed from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.operators import learning as L
from wordlake.plans.inputs import raw_traces
from wordlake.sources.tables import read_input


def growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.growth_accounting(raw_traces(spark, tables_dir))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.learning_curve(raw_traces(spark, tables_dir))


def missing_practice_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.missing_practice_audit(raw_traces(spark, tables_dir))


def hourly_activity_by_interface(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hourly_activity_by_interface(raw_traces(spark, tables_dir))


def accuracy_by_part_of_speech(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.accuracy_by_part_of_speech(raw_traces(spark, tables_dir))


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.redelivery_diff(read_input(spark, tables_dir, "trace_uploads"))
