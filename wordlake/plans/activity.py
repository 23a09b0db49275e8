"""Learner-activity and word-level analyses, computed from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.operators import activity as A
from wordlake.operators import lexemes as L
from wordlake.plans.inputs import named_cohort, raw_traces


def practices_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.practices_by_time_of_day(named_cohort(spark, tables_dir))


def lesson_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lesson_rollup(named_cohort(spark, tables_dir))


def practice_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    return A.practice_sessions(raw_traces(spark, tables_dir), gap)


def practice_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.practice_streaks(raw_traces(spark, tables_dir))


def daily_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_retention_cohorts(raw_traces(spark, tables_dir))


def rolling_weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_weekly_active_users(named_cohort(spark, tables_dir))


def interface_language_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.interface_language_matrix(raw_traces(spark, tables_dir))


def daily_session_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_session_accuracy(named_cohort(spark, tables_dir))


def user_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_vocabulary_size(named_cohort(spark, tables_dir))


def top_users_by_practices(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.top_users_by_practices(named_cohort(spark, tables_dir), k)


def lexeme_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lexeme_difficulty(raw_traces(spark, tables_dir))


def hardest_lexemes_top20(spark: SparkSession, tables_dir: str, k: int = 20, min_seen: int = 50) -> DataFrame:
    return L.hardest_lexemes(L.lexeme_difficulty(raw_traces(spark, tables_dir)), k, min_seen)


def forgetting_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.forgetting_curve(raw_traces(spark, tables_dir))
