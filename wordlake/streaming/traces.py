"""Streaming jobs over practice traces arriving as Parquet files.

Every job reads the landing folder with ``readStream`` and the fixed schema,
keeps its progress in a checkpoint folder, and is run with an available-now
trigger (process what has landed, then stop) or continuously.  Stopping a job
anywhere and starting it again with the same checkpoint and state folders
gives the same final tables:

* aggregates that must stay exact across batches and absorb late rows without
  a watermark (daily mart, hourly windows, sessions) keep their input rows per
  micro-batch and compute only the results that a batch touches
  (``wordlake.sinks.sources``); a replayed batch counts once;
* deduplication uses Spark's own streaming ``dropDuplicates`` state and an
  exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.functions import epoch_to_date, epoch_to_timestamp
from wordlake.operators import activity as A
from wordlake.schemas import DAILY_ACTIVITY_COLUMNS, RAW_TRACE_NAMES, RAW_TRACE_SCHEMA
from wordlake.plans.incremental import daily_activity_table, daily_source_rows
from wordlake.sinks.sources import TAGS, DerivedTable

USER_BUCKETS = 64
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_trace_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_TRACE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, checkpoint: str, handle, available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumns({"_source": F.lit(f"batch-{batch_id:012d}"), "_version": F.lit(0).cast("long")})


def _source(spark: SparkSession, batch_id: int) -> DataFrame:
    return _tag(spark.range(1), batch_id).select(*TAGS)


def daily_activity_stream(
    spark: SparkSession, source_dir: str, lookup: DataFrame, state_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the daily mart current from the trace stream; returns the mart after the run."""

    table = daily_activity_table(spark, f"{state_root}/daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(daily_source_rows(_tag(batch, batch_id), lookup), _source(spark, batch_id))

    _run(read_trace_stream(spark, source_dir, files_per_batch), f"{state_root}/checkpoints/daily", handle)
    return table.read().select(*DAILY_ACTIVITY_COLUMNS)


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "learning_language").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


def hourly_activity_stream(
    spark: SparkSession, source_dir: str, state_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """One-hour event-time windows per raw language code: rows and distinct learners."""
    table = DerivedTable(spark, f"{state_root}/hourly", ["window_start"], "_day", _hourly)

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("timestamp").isNotNull())
        hour = F.floor(F.col("timestamp") / F.lit(3600)) * F.lit(3600)
        rows = timed.select(
            epoch_to_date("timestamp").alias("_day"),
            epoch_to_timestamp(hour).alias("window_start"),
            "learning_language",
            "user_id",
        )
        table.apply(_tag(rows, batch_id), _source(spark, batch_id))

    _run(read_trace_stream(spark, source_dir, files_per_batch), f"{state_root}/checkpoints/hourly", handle)
    return table.read().select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "learning_language",
        "rows",
        "users",
    )


def session_windows_stream(
    spark: SparkSession, source_dir: str, state_root: str, gap: int = 1800, files_per_batch: int | None = None
) -> DataFrame:
    """Learner sessions (``gap`` seconds of inactivity) kept exact as late rows arrive.

    Lesson counts are stored per user; a batch recomputes the sessions of the
    users it touches, so a late lesson that bridges two sessions merges them.
    """
    table = DerivedTable(spark, f"{state_root}/sessions", ["user_id"], "_bucket", lambda rows: _sessions_gap(rows, gap))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        lessons = rows.groupBy("user_id", "timestamp", "learning_language").agg(F.count(F.lit(1)).alias("_w"))
        lessons = lessons.withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)))
        table.apply(_tag(lessons, batch_id), _source(spark, batch_id))

    _run(read_trace_stream(spark, source_dir, files_per_batch), f"{state_root}/checkpoints/sessions", handle)
    return table.read().select(
        "user_id", "session_start", "session_end", "lessons", "word_rows", "languages"
    )


def _sessions_gap(rows: DataFrame, gap: int) -> DataFrame:
    per_lang = rows.groupBy("user_id", "timestamp", "learning_language").agg(F.sum("_w").alias("_w"))
    return A.sessions_from_lessons(per_lang, gap)


def dedup_stream(spark: SparkSession, source_dir: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Each distinct trace row once, however late its copies arrive.

    The rows seen so far are kept in RocksDB on the executors' disks, as they outgrow memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = read_trace_stream(spark, source_dir, files_per_batch).dropDuplicates(RAW_TRACE_NAMES)
    out = f"{state_root}/dedup/rows"
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state_root}/checkpoints/dedup")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RAW_TRACE_SCHEMA).parquet(out)
