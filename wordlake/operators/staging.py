"""Base rows, the English-interface cohort and language naming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.functions import epoch_to_date, epoch_to_timestamp, row_uuid
from wordlake.schemas import BASE_TRACE_NAMES, RAW_TRACE_NAMES

DEFAULT_FILE_NAME = "practice_traces.csv"


def enrich_traces(raw: DataFrame, file_name: str = DEFAULT_FILE_NAME) -> DataFrame:
    """12 raw columns to the 16 base columns.

    Adds a random row id and the source file name in front and the event instant
    and its UTC date at the end.  One row out per row in; nothing is trimmed,
    recoded, deduplicated or filtered.
    """
    return raw.select(
        row_uuid().alias("unique_row_id"),
        F.lit(file_name).alias("filename"),
        *[F.col(c) for c in RAW_TRACE_NAMES],
        epoch_to_timestamp("timestamp").alias("event_ts"),
        epoch_to_date("timestamp").alias("event_dt"),
    )


def with_event_time(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``event_ts`` and ``event_dt`` (no row id, stays deterministic)."""
    return raw.withColumns(
        {"event_ts": epoch_to_timestamp("timestamp"), "event_dt": epoch_to_date("timestamp")}
    )


def stage_traces(base: DataFrame, ui_language: str = "en") -> DataFrame:
    """Base rows whose interface language equals ``ui_language`` exactly.

    Case- and space-sensitive; NULL never matches.  Repeated rows stay.
    """
    cols = [c for c in BASE_TRACE_NAMES if c in base.columns]
    return base.where(F.col("ui_language") == F.lit(ui_language)).select(*cols)


def name_languages(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the language code by its name (left join on the exact code).

    A code without a name (or a NULL code) keeps its row with a NULL name.  The
    original code is kept as ``learning_language_cd`` for jobs that need it.
    Spark broadcasts the lookup when its stored size allows it.
    """
    lk = lookup.select("language_cd", "language_desc")
    joined = staged.join(lk, staged["learning_language"] == lk["language_cd"], "left")
    return joined.select(
        *[F.col(c) for c in staged.columns if c != "learning_language"],
        F.col("language_desc").alias("learning_language"),
        staged["learning_language"].alias("learning_language_cd"),
    )


def language_lookup_join(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged rows with language names, in the columns the marts read."""
    return name_languages(staged, lookup).select(
        "user_id", "learning_language", "lexeme_id", "event_ts", "event_dt", "history_seen", "history_correct"
    )
