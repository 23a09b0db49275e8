"""Incremental jobs: resumable upload loads and mart upserts.

All of them keep their input rows per source (a delivered file, or the initial
trace table) and compute only the results that a batch touches; see
``wordlake.sinks.sources``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.operators import marts as M
from wordlake.operators.staging import name_languages, with_event_time
from wordlake.plans.inputs import language_codes, raw_traces
from wordlake.plans.runs import resolve_warehouse
from wordlake.schemas import BASE_TRACE_SCHEMA, DAILY_ACTIVITY_COLUMNS, RAW_TRACE_NAMES, USER_LANGUAGE_COLUMNS
from wordlake.sinks.sources import TAGS, DerivedTable, SourceStore
from wordlake.sources import uploads as U
from wordlake.sources.tables import read_input

PAIR_BUCKETS = 64


def _file_tags() -> dict[str, Column]:
    return {"_source": F.concat(F.lit("file:"), F.col("file_name")), "_version": F.unix_micros("upload_ts")}


def _delivery_tags() -> dict[str, Column]:
    """Each delivery as a source of its own, so that a later one doesn't replace it."""
    return {"_source": F.concat_ws("@", "file_name", F.unix_micros("upload_ts").cast("string")), "_version": F.lit(0).cast("long")}


def latest_batch(uploads: DataFrame) -> DataFrame:
    """Valid records of each file's latest delivery, tagged with the file as source."""
    return U.latest_deliveries(U.valid_records(U.judge_records(uploads)), uploads).withColumns(_file_tags())


def _bring(spark: SparkSession, tables_dir: str, table: DerivedTable, prepare) -> None:
    """Apply the initial trace table, then the latest delivery of every file.

    The deliveries are listed from all their records, so one without a row for the
    mart still takes the place of its file's earlier delivery.
    """
    initial = {"_source": F.lit("table:practice_traces"), "_version": F.lit(0).cast("long")}
    if table.store.is_empty():
        table.apply(prepare(raw_traces(spark, tables_dir).withColumns(initial)), spark.range(1).select(*[c.alias(n) for n, c in initial.items()]))
    uploads = read_input(spark, tables_dir, "trace_uploads")
    table.apply(prepare(latest_batch(uploads)), uploads.select(*[c.alias(n) for n, c in _file_tags().items()]))


def daily_activity_table(spark: SparkSession, root: str) -> DerivedTable:
    return DerivedTable(spark, root, ["event_dt"], "event_dt", M.daily_language_activity)


def daily_source_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tagged trace rows of the cohort as the daily mart needs them."""
    named = name_languages(with_event_time(rows.where(F.col("ui_language") == "en")), lookup)
    return named.select("event_dt", "learning_language", "user_id", "lexeme_id", *TAGS)


def upsert_daily_activity(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily mart from ``practice_traces``, then upserted with the latest delivery of every file."""
    table = daily_activity_table(spark, f"{resolve_warehouse(spark, warehouse, 'upsert_daily_activity')}/daily_activity")
    lookup = language_codes(spark, tables_dir)
    _bring(spark, tables_dir, table, lambda rows: daily_source_rows(rows, lookup))
    return table.read().select(*DAILY_ACTIVITY_COLUMNS)


def _pairs_from_peaks(peaks: DataFrame) -> DataFrame:
    lexemes = peaks.groupBy("user_id", "learning_language", "lexeme_id").agg(
        F.min("first_activity_ts").alias("first_activity_ts"),
        F.max("last_activity_ts").alias("last_activity_ts"),
        F.max("lexeme_history_correct").alias("lexeme_history_correct"),
        F.max("lexeme_history_seen").alias("lexeme_history_seen"),
    )
    return M.user_learning_language(M.user_language_totals(lexemes))


def user_language_table(spark: SparkSession, root: str) -> DerivedTable:
    return DerivedTable(spark, root, ["user_id", "learning_language"], "_bucket", _pairs_from_peaks)


def word_peaks(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per source, the counter peaks of each user's words: the state that later merges need."""
    named = name_languages(with_event_time(rows.where(F.col("ui_language") == "en")), lookup)
    peaks = named.groupBy(*TAGS, "user_id", "learning_language", "lexeme_id").agg(
        F.min("event_ts").alias("first_activity_ts"),
        F.max("event_ts").alias("last_activity_ts"),
        F.max("history_correct").alias("lexeme_history_correct"),
        F.max("history_seen").alias("lexeme_history_seen"),
    )
    return peaks.withColumn("_bucket", F.pmod(F.xxhash64("user_id", "learning_language"), F.lit(PAIR_BUCKETS)))


def merge_user_learning_language(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """User-language mart from ``practice_traces``, then merged with the latest delivery of every file."""
    root = f"{resolve_warehouse(spark, warehouse, 'merge_user_learning_language')}/user_learning_language"
    table, lookup = user_language_table(spark, root), language_codes(spark, tables_dir)
    _bring(spark, tables_dir, table, lambda rows: word_peaks(rows, lookup))
    return table.read().select(*USER_LANGUAGE_COLUMNS)


def load_new_deliveries(spark: SparkSession, uploads: DataFrame, root: str, tags: dict[str, Column]) -> SourceStore:
    """Append the valid and the malformed records of every delivery that the store doesn't hold yet."""
    store = SourceStore(spark, root)
    tagged = uploads.withColumns(tags)
    attempt = store.begin(tagged)
    if attempt is not None:
        judged = U.judge_records(attempt.of_sources(tagged)).persist()
        try:
            attempt.write("quarantine", U.quarantined_records(judged).withColumns(tags))
            valid = U.valid_records(judged).withColumns(tags)
            attempt.write("base", U.to_base_rows(valid, extra=["file_name", "upload_ts", "record_no", *TAGS]), "event_dt")
        finally:
            judged.unpersist()
        attempt.complete()
    return store


DELIVERED = "file_name string, upload_ts timestamp, record_no bigint, _source string, _version bigint"


def stored_rows(store: SourceStore) -> DataFrame:
    """Base rows of the deliveries in a store, with the delivery and record they came from."""
    return store.live("base", T.StructType(BASE_TRACE_SCHEMA.fields + T.StructType.fromDDL(DELIVERED).fields))


def stored_quarantine(store: SourceStore) -> DataFrame:
    """Malformed records of the deliveries in a store, with their reason."""
    return store.live("quarantine", T.StructType.fromDDL(f"record string, reason string, {DELIVERED}"))


def resume_load(spark: SparkSession, uploads: DataFrame, root: str) -> DataFrame:
    """Load every delivery not yet recorded; returns rows loaded and quarantined per delivery.

    A delivery is recorded together with its rows, also when none of them is
    valid, so a stopped or repeated run loses and doubles nothing.
    """
    store = load_new_deliveries(spark, uploads, root, _delivery_tags())
    counts = [F.count_if(F.col("ok")).alias("rows_loaded"), F.count_if(~F.col("ok")).alias("rows_quarantined")]
    key = ["file_name", "upload_ts"]
    known = stored_rows(store).select(*key, F.lit(True).alias("ok")).unionByName(stored_quarantine(store).select(*key, F.lit(False).alias("ok")))
    deliveries = uploads.select(*key, F.lit(None).cast("boolean").alias("ok")).distinct()
    return deliveries.unionByName(known).groupBy(*key).agg(*counts)


def resume_upload_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    root = f"{resolve_warehouse(spark, warehouse, 'resume_upload_load')}/upload_load"
    return resume_load(spark, read_input(spark, tables_dir, "trace_uploads"), root)


def merge_current_traces(spark: SparkSession, uploads: DataFrame, root: str) -> DataFrame:
    """Merge deliveries into the current traces: each file's rows come from its latest delivery.

    Applying deliveries one by one, in batches or all at once, or applying one
    again, ends in the same table.  Malformed records are quarantined in the same way.
    """
    store = load_new_deliveries(spark, uploads, root, _file_tags())
    return stored_rows(store).select("file_name", "upload_ts", "record_no", *RAW_TRACE_NAMES)


def upsert_uploads_by_file(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    root = f"{resolve_warehouse(spark, warehouse, 'upsert_uploads_by_file')}/current_traces"
    return merge_current_traces(spark, read_input(spark, tables_dir, "trace_uploads"), root)
