"""Dashboard report tables, computed from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.operators import marts as M
from wordlake.operators import reports as R
from wordlake.plans.inputs import named_cohort


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.build_pairs(named_cohort(spark, tables_dir))


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accuracy_samples(_pairs(spark, tables_dir))


def users_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.users_by_language(_pairs(spark, tables_dir))


def language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.language_share(R.users_by_language(_pairs(spark, tables_dir)))


def language_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.language_domain(_pairs(spark, tables_dir))


def accuracy_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _samples(spark, tables_dir)


def median_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.median_accuracy(_samples(spark, tables_dir))


def languages_by_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.languages_by_median(R.median_accuracy(_samples(spark, tables_dir)))


def accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accuracy_summary(_samples(spark, tables_dir))


def accuracy_density(spark: SparkSession, tables_dir: str, lo: float = 0.0, hi: float = 1.0, steps: int = 200) -> DataFrame:
    return R.accuracy_density(_samples(spark, tables_dir), lo, hi, steps)


def accuracy_violin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _samples(spark, tables_dir)
    return R.accuracy_violin_rows(R.accuracy_density(samples), R.accuracy_summary(samples))


def distinct_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_languages(_pairs(spark, tables_dir))


def accuracy_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return R.accuracy_histogram(_samples(spark, tables_dir), bins)


def user_accuracy_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_accuracy_percentile(_pairs(spark, tables_dir))


def daily_practices_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_practices_per_user(M.daily_language_activity(named_cohort(spark, tables_dir)))


def practice_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = named_cohort(spark, tables_dir)
    rates = R.daily_practices_per_user(M.daily_language_activity(named))
    return R.practice_trend(rates, R.language_domain(M.build_pairs(named)))


def share_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.share_report_labels(language_share(spark, tables_dir))


def practice_trend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.practice_trend_labels(practice_trend(spark, tables_dir))


def languages_per_user_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.languages_per_user_distribution(M.user_summary(_pairs(spark, tables_dir)))
