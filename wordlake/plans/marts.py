"""Staging and the three marts, computed from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.operators import marts as M
from wordlake.operators.staging import enrich_traces, with_event_time
from wordlake.operators.staging import language_lookup_join as lookup_join
from wordlake.operators.staging import stage_traces as stage
from wordlake.plans.inputs import language_codes, named_cohort, raw_traces


def stage_traces(spark: SparkSession, tables_dir: str, ui_language: str = "en") -> DataFrame:
    """The English-interface cohort of the base rows, all 16 base columns."""
    # The filter is placed under the row-id projection: uuid() is
    # non-deterministic, and Catalyst will not push a filter through it.
    raw = raw_traces(spark, tables_dir)
    return stage(enrich_traces(raw.where(raw["ui_language"] == ui_language)), ui_language)


def language_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with the language name in place of the code."""
    raw = raw_traces(spark, tables_dir)
    return lookup_join(stage(with_event_time(raw)), language_codes(spark, tables_dir))


def daily_language_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_language_activity(named_cohort(spark, tables_dir))


def lexeme_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.lexeme_history(named_cohort(spark, tables_dir))


def user_language_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.user_language_totals(M.lexeme_history(named_cohort(spark, tables_dir)))


def user_learning_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.build_pairs(named_cohort(spark, tables_dir))


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.user_summary(M.build_pairs(named_cohort(spark, tables_dir)))
