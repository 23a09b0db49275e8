"""The three marts and their intermediate roll-ups.

Each level is a plain ``groupBy().agg()`` so Spark aggregates partially before
every shuffle; hot users or hot words are combined map-side instead of being
sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.functions import guarded_ratio
from wordlake.schemas import DAILY_ACTIVITY_COLUMNS, USER_LANGUAGE_COLUMNS, USER_SUMMARY_COLUMNS


def daily_language_activity(named: DataFrame) -> DataFrame:
    """Per UTC date and language name: word-practice rows, distinct users, distinct words."""
    return (
        named.groupBy("event_dt", "learning_language")
        .agg(
            F.count(F.lit(1)).alias("practices_completed"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("lexeme_id").alias("unique_lexeme_practiced"),
        )
        .select(*DAILY_ACTIVITY_COLUMNS)
    )


def lexeme_history(named: DataFrame) -> DataFrame:
    """Per user, language name and word: first/last activity and the two counter peaks.

    The peaks are independent maxima and may come from different rows.
    """
    return named.groupBy("user_id", "learning_language", "lexeme_id").agg(
        F.min("event_ts").alias("first_activity_ts"),
        F.max("event_ts").alias("last_activity_ts"),
        F.max("history_correct").alias("lexeme_history_correct"),
        F.max("history_seen").alias("lexeme_history_seen"),
    )


def user_language_totals(lexemes: DataFrame) -> DataFrame:
    """Per user and language name: activity span and summed per-word peaks."""
    return lexemes.groupBy("user_id", "learning_language").agg(
        F.min("first_activity_ts").alias("first_activity_ts"),
        F.max("last_activity_ts").alias("last_activity_ts"),
        F.sum("lexeme_history_correct").alias("user_history_correct"),
        F.sum("lexeme_history_seen").alias("user_history_seen"),
    )


def user_learning_language(totals: DataFrame) -> DataFrame:
    """User-language mart: guarded accuracy and the constant ``total_practices`` of 1.

    The input is already unique on (user_id, learning_language), so counting its
    rows per key always gives 1; it is written as a projection, not a regroup.
    """
    return totals.select(
        "user_id",
        "learning_language",
        "user_history_correct",
        "user_history_seen",
        guarded_ratio("user_history_correct", "user_history_seen").alias("overall_accuracy"),
        "first_activity_ts",
        "last_activity_ts",
        F.lit(1).cast("long").alias("total_practices"),
    ).select(*USER_LANGUAGE_COLUMNS)


def user_summary(pairs: DataFrame) -> DataFrame:
    """Per user: activity span, language rows, named languages, pooled accuracy."""
    return (
        pairs.groupBy("user_id")
        .agg(
            F.min("first_activity_ts").alias("first_activity_ts"),
            F.max("last_activity_ts").alias("last_activity_ts"),
            F.sum("total_practices").alias("total_practices"),
            F.count_distinct("learning_language").alias("cnt_learning_languages"),
            guarded_ratio(F.sum("user_history_correct"), F.sum("user_history_seen")).alias("overall_accuracy"),
        )
        .select(*USER_SUMMARY_COLUMNS)
    )


def build_pairs(named: DataFrame) -> DataFrame:
    """Named staged rows straight to the user-language mart."""
    return user_learning_language(user_language_totals(lexeme_history(named)))
