"""Word-level statistics: difficulty, hardest words, forgetting curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordlake.functions import delta_bucket, guarded_ratio

LANG = "learning_language"


def lexeme_difficulty(raw: DataFrame) -> DataFrame:
    """Per language code and word: rows, learners and pooled in-lesson accuracy."""
    return (
        raw.where(F.col("lexeme_id").isNotNull())
        .groupBy(LANG, "lexeme_id")
        .agg(
            F.count(F.lit(1)).alias("practices"),
            F.count_distinct("user_id").alias("users"),
            F.sum("session_seen").alias("session_seen"),
            F.sum("session_correct").alias("session_correct"),
        )
        .withColumn("accuracy", guarded_ratio("session_correct", "session_seen"))
    )


def hardest_lexemes(difficulty: DataFrame, k: int = 20, min_seen: int = 50) -> DataFrame:
    """Per language code, the ``k`` least accurate words with at least ``min_seen`` exposures."""
    cand = difficulty.where((F.col("session_seen") >= min_seen) & F.col("accuracy").isNotNull())
    w = Window.partitionBy(LANG).orderBy(F.asc("accuracy"), F.desc("session_seen"), F.asc("lexeme_id"))
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(LANG, F.col("rank").cast("int").alias("rank"), "lexeme_id", "session_seen", "accuracy")
    )


def forgetting_curve(raw: DataFrame) -> DataFrame:
    """Mean recall and pooled in-lesson recall by time since last practice, per language code."""
    rows = raw.where(F.col("delta").isNotNull() & F.col("p_recall").isNotNull() & ~F.isnan("p_recall"))
    both = F.col("session_seen").isNotNull() & F.col("session_correct").isNotNull()
    return (
        rows.groupBy(LANG, delta_bucket("delta").alias("delta_bucket"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("p_recall").alias("mean_p_recall"),
            F.sum(F.when(both, F.col("session_correct"))).alias("_c"),
            F.sum(F.when(both, F.col("session_seen"))).alias("_s"),
        )
        .select(LANG, "delta_bucket", "rows", "mean_p_recall", guarded_ratio("_c", "_s").alias("pooled_recall"))
    )
