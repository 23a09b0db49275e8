"""Delivered CSV records read as a stream: typed rows out, malformed records quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.schemas import RAW_TRACE_SCHEMA
from wordlake.sinks.sources import SourceStore
from wordlake.sources import uploads as U

UPLOAD_SCHEMA = "file_name string, upload_ts timestamp, record_no bigint, record string"


def _valid_schema() -> T.StructType:
    delivery, tags = T.StructType.fromDDL("file_name string, upload_ts timestamp, record_no bigint"), T.StructType.fromDDL("_source string, _version bigint")
    return T.StructType(delivery.fields + RAW_TRACE_SCHEMA.fields + tags.fields)


def upload_ingest_stream(
    spark: SparkSession, source_dir: str, state_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Judge each record as it arrives (records are independent, so a delivery may span batches).

    Each micro-batch appends its valid rows and its malformed records together;
    a batch replayed after a restart counts once.  Returns the valid rows so far.
    """
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    store = SourceStore(spark, f"{state_root}/ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tags = {"_source": F.lit(f"batch-{batch_id:012d}"), "_version": F.lit(0).cast("long")}
        attempt = store.begin(spark.range(1).withColumns(tags))
        if attempt is None:
            return
        judged = U.judge_records(batch).persist()
        try:
            attempt.write("valid", U.valid_records(judged).withColumns(tags))
            attempt.write("quarantine", U.quarantined_records(judged).withColumns(tags))
        finally:
            judged.unpersist()
        attempt.complete()

    query = (
        reader.parquet(source_dir)
        .writeStream.option("checkpointLocation", f"{state_root}/checkpoints/ingest")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.live("valid", _valid_schema()).drop("_source", "_version")
