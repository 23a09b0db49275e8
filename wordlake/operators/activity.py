"""Learner activity: time of day, lessons, sessions, streaks, retention, reach.

One account can hold a large share of all rows, so nothing here partitions a
window by user alone over raw rows.  Rows are first collapsed to distinct
lesson times or active days; windows then run per (user, day) -- at most 86,400
distinct lesson seconds -- or per user over active days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordlake.functions import epoch_to_date, epoch_to_timestamp, guarded_ratio, part_of_day
from wordlake.operators.joins import ns_join

LANG = "learning_language"


def practices_by_time_of_day(named: DataFrame) -> DataFrame:
    """Rows, lessons (distinct user and time) and users per language name and part of the UTC day."""
    return (
        named.select(LANG, part_of_day("event_ts").alias("part_of_day"), "user_id", "timestamp")
        .groupBy(LANG, "part_of_day")
        .agg(
            F.count(F.lit(1)).alias("practices"),
            F.count_distinct(F.struct("user_id", "timestamp")).alias("lessons"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def lesson_rollup(named: DataFrame) -> DataFrame:
    """True lessons (distinct user, language code, time) beside word rows per date and language name."""
    return (
        named.groupBy("event_dt", LANG)
        .agg(
            F.count_distinct(F.struct("user_id", "learning_language_cd", "timestamp")).alias("lessons"),
            F.count(F.lit(1)).alias("word_rows"),
        )
        .select("event_dt", LANG, "lessons", "word_rows", (F.col("word_rows") / F.col("lessons")).alias("words_per_lesson"))
    )


def session_starts(lessons: DataFrame, gap: int = 1800) -> DataFrame:
    """For distinct ``(user_id, timestamp)`` lesson times, the start time of each one's session.

    A session starts at a user's first time and wherever a time exceeds the
    previous one by more than ``gap`` seconds.  The previous time comes from a
    window per (user, UTC day), or, for a day's first lesson, from the last
    lesson of the user's previous active day; the running latest start is
    carried the same way.
    """
    day = F.floor(F.col("timestamp") / F.lit(86400))
    t = lessons.select("user_id", "timestamp").withColumn("_day", day)
    wd = Window.partitionBy("user_id", "_day").orderBy("timestamp")
    wu = Window.partitionBy("user_id").orderBy("_day")
    days = t.groupBy("user_id", "_day").agg(F.max("timestamp").alias("_day_last"))
    days = days.withColumn("_prev_day_last", F.lag("_day_last").over(wu))
    t = t.withColumn("_prev_in_day", F.lag("timestamp").over(wd))
    t = t.join(days.select("user_id", "_day", "_prev_day_last"), ["user_id", "_day"])
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    t = t.withColumn("_start", F.when(prev.isNull() | (F.col("timestamp") - prev > F.lit(gap)), F.col("timestamp")))
    t = t.withColumn("_start_in_day", F.max("_start").over(wd.rowsBetween(Window.unboundedPreceding, 0)))
    day_starts = t.groupBy("user_id", "_day").agg(F.max("_start").alias("_day_start"))
    day_starts = day_starts.withColumn(
        "_prev_start", F.max("_day_start").over(wu.rowsBetween(Window.unboundedPreceding, -1))
    )
    t = t.join(day_starts.select("user_id", "_day", "_prev_start"), ["user_id", "_day"])
    return t.select("user_id", "timestamp", F.coalesce("_start_in_day", "_prev_start").alias("session_start"))


def sessions_from_lessons(per_lang: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions from ``(user_id, timestamp, learning_language, _w)`` word-row counts."""
    lessons = per_lang.select("user_id", "timestamp").distinct()
    starts = session_starts(lessons, gap)
    return (
        per_lang.join(starts, ["user_id", "timestamp"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("timestamp").alias("_end"),
            F.count_distinct("timestamp").alias("lessons"),
            F.sum("_w").alias("word_rows"),
            F.count_distinct(LANG).alias("languages"),
        )
        .select(
            "user_id",
            epoch_to_timestamp("session_start").alias("session_start"),
            epoch_to_timestamp("_end").alias("session_end"),
            "lessons",
            F.col("word_rows").cast("long").alias("word_rows"),
            "languages",
        )
    )


def practice_sessions(raw: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions of each learner: lesson times no more than ``gap`` seconds apart."""
    rows = raw.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    per_lang = rows.groupBy("user_id", "timestamp", LANG).agg(F.count(F.lit(1)).alias("_w"))
    return sessions_from_lessons(per_lang, gap)


def active_days(raw: DataFrame) -> DataFrame:
    """Distinct ``(user_id, active_date)`` for rows with a user and a time."""
    rows = raw.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.select("user_id", epoch_to_date("timestamp").alias("d")).distinct()


def practice_streaks(raw: DataFrame) -> DataFrame:
    """Active days and the longest run of consecutive active UTC days per learner."""
    days = active_days(raw)
    w = Window.partitionBy("user_id").orderBy("d")
    islands = days.withColumn("_g", F.date_sub("d", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "_g").agg(F.min("d").alias("_start"), F.count(F.lit(1)).alias("_len"), F.max("d").alias("_last"))
    return runs.groupBy("user_id").agg(
        F.sum("_len").alias("active_days"),
        F.max("_len").alias("longest_streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("longest_streak_start"),
        F.max("_last").alias("last_active_date"),
    )


def daily_retention_cohorts(raw: DataFrame) -> DataFrame:
    """Users of each first-activity date active ``day_offset`` days later."""
    days = active_days(raw)
    cohort = days.groupBy("user_id").agg(F.min("d").alias("cohort_date"))
    sizes = cohort.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        days.join(cohort, "user_id")
        .select("cohort_date", F.datediff("d", "cohort_date").alias("day_offset"))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_date").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def rolling_weekly_active_users(named: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users per language over the trailing ``days`` dates, for each date with activity.

    Each distinct (user, language, date) is spread to the ``days`` dates whose
    window holds it, then counted distinct per (date, language).
    """
    dated = named.where(F.col("event_dt").isNotNull())
    keys = dated.select("event_dt", LANG).distinct()
    du = dated.where(F.col("user_id").isNotNull()).select("event_dt", LANG, "user_id").distinct()
    daily = du.groupBy("event_dt", LANG).agg(F.count(F.lit(1)).alias("daily_active_users"))
    spread = du.select(
        LANG, "user_id", F.explode(F.sequence("event_dt", F.date_add("event_dt", days - 1))).alias("event_dt")
    )
    weekly = spread.groupBy("event_dt", LANG).agg(F.count_distinct("user_id").alias("weekly_active_users"))
    out = ns_join(keys, daily, ["event_dt", LANG], "left")
    out = ns_join(out, weekly, ["event_dt", LANG], "left")
    return out.select(
        "event_dt",
        LANG,
        F.coalesce("daily_active_users", F.lit(0)).alias("daily_active_users"),
        F.coalesce("weekly_active_users", F.lit(0)).alias("weekly_active_users"),
    )


def interface_language_matrix(raw: DataFrame) -> DataFrame:
    """Rows, users and row share per raw (ui_language, learning_language) code pair."""
    total = raw.select(F.count(F.lit(1))).scalar()
    return (
        raw.groupBy("ui_language", LANG)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
        .select("ui_language", LANG, "rows", "users", (F.col("rows") / total).cast("double").alias("share"))
    )


def daily_session_accuracy(named: DataFrame) -> DataFrame:
    """In-lesson accuracy per date and language name from the session counters."""
    return (
        named.groupBy("event_dt", LANG)
        .agg(F.sum("session_seen").alias("session_seen"), F.sum("session_correct").alias("session_correct"))
        .select(
            "event_dt", LANG, "session_seen", "session_correct",
            guarded_ratio("session_correct", "session_seen").alias("session_accuracy"),
        )
    )


def user_vocabulary_size(named: DataFrame) -> DataFrame:
    """Distinct words and active days per learner and language name."""
    return named.groupBy("user_id", LANG).agg(
        F.count_distinct("lexeme_id").alias("words_practised"),
        F.count_distinct("event_dt").alias("active_days"),
    )


def top_users_by_practices(named: DataFrame, k: int = 10) -> DataFrame:
    """Per language name, the ``k`` learners with most word rows (ties by user id).

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so each map task sends at most ``k`` rows per language.
    """
    counts = named.where(F.col("user_id").isNotNull()).groupBy(LANG, "user_id").agg(
        F.count(F.lit(1)).alias("practices")
    )
    w = Window.partitionBy(LANG).orderBy(F.desc("practices"), F.asc("user_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(LANG, F.col("rank").cast("int").alias("rank"), "user_id", "practices")
    )
