"""How learners come and go, and how words stick: growth, learning curve, gaps in the traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlake.functions import epoch_to_date, epoch_to_timestamp, guarded_ratio

LANG = "learning_language"
WORD = ["user_id", LANG, "lexeme_id"]


def growth_accounting(raw: DataFrame) -> DataFrame:
    """Per calendar date from the first to the last active one: active learners, and how they changed since the day before."""
    days = raw.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", epoch_to_date("timestamp").alias("day")).distinct()
    own = Window.partitionBy("user_id").orderBy("day")
    known = days.withColumns({"last": F.lag("day").over(own), "next": F.lead("day").over(own)})
    since, until = F.date_diff("day", "last"), F.date_diff("next", "day")
    # Each active day counts on its own date, and as a loss on the next date if the learner is away then.
    events = known.select(F.inline(F.array(
        F.struct(F.col("day").alias("event_dt"), F.when(since.isNull(), "new").when(since == 1, "continuing").otherwise("returning").alias("kind")),
        F.struct(F.date_add("day", 1).alias("event_dt"), F.when(until.isNull() | (until > 1), "lost").alias("kind")))))
    counted = events.groupBy("event_dt").agg(*[F.count_if(F.col("kind") == k).alias(f"{k}_users") for k in ["new", "continuing", "returning", "lost"]])
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("event_dt"))
    kinds = {c: F.coalesce(c, F.lit(0)) for c in ["new_users", "continuing_users", "returning_users", "lost_users"]}
    active = kinds["new_users"] + kinds["continuing_users"] + kinds["returning_users"]
    return calendar.join(counted, "event_dt", "left").select("event_dt", active.alias("active_users"), *[v.alias(k) for k, v in kinds.items()])


def _practised(raw: DataFrame) -> DataFrame:
    return raw.where("user_id IS NOT NULL AND lexeme_id IS NOT NULL AND timestamp IS NOT NULL")


def learning_curve(raw: DataFrame) -> DataFrame:
    """Per language code: mean recall at the first, second and each later practice of a word by a learner."""
    known = F.when(~F.isnan("p_recall"), F.col("p_recall"))
    practices = _practised(raw).groupBy(*WORD, "timestamp").agg(F.avg(known).alias("recall"))
    number = F.row_number().over(Window.partitionBy(*WORD).orderBy("timestamp")).cast("long")
    numbered = practices.withColumn("practice_no", number)
    return numbered.groupBy(LANG, "practice_no").agg(F.count("*").alias("practices"), F.avg("recall").alias("mean_recall"))


def missing_practice_audit(raw: DataFrame) -> DataFrame:
    """Per language code: steps between lessons on a word whose exposure counter moved as expected, jumped ahead or fell.

    A jump shows exposures that the traces lack.
    """
    lessons = _practised(raw).where("history_seen IS NOT NULL AND session_seen IS NOT NULL").groupBy(*WORD, "timestamp").agg(
        F.max("history_seen").alias("seen"), F.max("session_seen").alias("now"))
    expected = F.lag(F.col("seen") + F.col("now")).over(Window.partitionBy(*WORD).orderBy("timestamp"))
    excess = F.col("excess")
    return lessons.withColumn("excess", F.col("seen") - expected).groupBy(LANG).agg(
        F.count("excess").alias("steps"),
        F.count_if(excess == 0).alias("complete_steps"),
        F.count_if(excess > 0).alias("gap_steps"),
        F.coalesce(F.sum(F.when(excess > 0, excess)), F.lit(0)).alias("missing_exposures"),
        F.count_if(excess < 0).alias("reset_steps"),
    )


def hourly_activity_by_interface(raw: DataFrame) -> DataFrame:
    """One-hour UTC windows per raw interface code: practised words and distinct learners."""
    hour = F.floor(F.col("timestamp") / 3600)
    grouped = raw.where("timestamp IS NOT NULL").groupBy(hour.alias("h"), "ui_language").agg(
        F.count("*").alias("practices"), F.count_distinct("user_id").alias("users"))
    start = lambda shift: epoch_to_timestamp((F.col("h") + shift) * 3600)
    return grouped.select(
        start(0).alias("window_start"), start(1).alias("window_end"), "ui_language", F.pmod("h", F.lit(24)).cast("int").alias("hour_of_day"), "practices", "users")


def part_of_speech(tag: Column) -> Column:
    """The first part in a word tag ``surface/lemma<part>...``; NULL if it names none."""
    pattern = r"^[^/]*+/[^<]*+<([^>]*+)>"
    return F.when(tag.rlike(pattern), F.regexp_extract(tag, pattern, 1))


def accuracy_by_part_of_speech(raw: DataFrame) -> DataFrame:
    """Per language code and part of speech: practised words, distinct words and in-lesson accuracy."""
    return raw.groupBy(LANG, part_of_speech(F.col("lexeme_string")).alias("part_of_speech")).agg(
        F.count("*").alias("practices"), F.count_distinct("lexeme_id").alias("words"),
        F.sum("session_seen").alias("session_seen"), F.sum("session_correct").alias("session_correct"),
    ).withColumn("accuracy", guarded_ratio("session_correct", "session_seen"))


def redelivery_diff(uploads: DataFrame) -> DataFrame:
    """Records that a file's delivery holds more or fewer times than the one before it.

    Each delivery's records count for it and against the next one, so one grouping compares all neighbours.
    """
    by_file = Window.partitionBy("file_name").orderBy("upload_ts")
    deliveries = uploads.select("file_name", "upload_ts").distinct().withColumns({"last": F.lag("upload_ts").over(by_file), "next": F.lead("upload_ts").over(by_file)})
    held = uploads.groupBy("file_name", "upload_ts", "record").count().join(deliveries.where("last IS NOT NULL OR next IS NOT NULL"), ["file_name", "upload_ts"])
    both = held.select("file_name", "record", F.inline(F.array(
        F.struct(F.when(F.col("last").isNotNull(), F.col("upload_ts")).alias("upload_ts"), F.col("last").alias("previous_upload_ts"), F.col("count").alias("n")),
        F.struct(F.col("next").alias("upload_ts"), F.col("upload_ts").alias("previous_upload_ts"), (-F.col("count")).alias("n")))))
    changed = both.where("upload_ts IS NOT NULL").groupBy("file_name", "upload_ts", "previous_upload_ts", "record").agg(F.sum("n").alias("n")).where("n <> 0")
    return changed.select("file_name", "upload_ts", "previous_upload_ts", "record", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))
