"""Delivered trace files: strict load, quarantine and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.plans.loads import BASE_TABLE, write_base_rows
from wordlake.plans.runs import resolve_warehouse
from wordlake.sinks.tables import write_table
from wordlake.sources import uploads as U
from wordlake.sources.tables import read_input, read_table

QUARANTINE_TABLE = "upload_quarantine"


class MalformedUploadError(RuntimeError):
    """A strict load met a malformed record."""


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "trace_uploads")


def strict_records(uploads: DataFrame) -> DataFrame:
    """The typed data records of deliveries that may hold no malformed one; raises if they do."""
    judged = U.judge_records(uploads)
    first_bad = judged.where(F.col("reason").isNotNull()).select("file_name", "record_no", "reason").limit(1).collect()
    if first_bad:
        b = first_bad[0]
        raise MalformedUploadError(f"malformed record {b['record_no']} of {b['file_name']}: {b['reason']}")
    return U.valid_records(judged)


def strict_load(spark: SparkSession, uploads: DataFrame, warehouse: str) -> DataFrame:
    """Load every delivery into the base table, or fail without writing when any record is malformed."""
    write_base_rows(spark, strict_records(uploads), warehouse, U.delivery_filename("file_name"))
    return read_table(spark, warehouse, BASE_TABLE)


def load_trace_uploads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Strict load of the files whose sender checks them first."""
    wh = resolve_warehouse(spark, warehouse, "load_trace_uploads")
    return strict_load(spark, read_input(spark, tables_dir, "checked_uploads"), wh)


def quarantine_load(spark: SparkSession, uploads: DataFrame, warehouse: str) -> DataFrame:
    """Valid records to the base table, malformed ones (with reason) to the quarantine table."""
    judged = U.judge_records(uploads).persist()
    try:
        write_table(U.quarantined_records(judged), warehouse, QUARANTINE_TABLE)
        write_base_rows(spark, U.valid_records(judged), warehouse, U.delivery_filename("file_name"))
    finally:
        judged.unpersist()
    return read_table(spark, warehouse, BASE_TABLE)


def quarantine_trace_uploads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = resolve_warehouse(spark, warehouse, "quarantine_trace_uploads")
    return quarantine_load(spark, _uploads(spark, tables_dir), wh)


def upload_record_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    up = _uploads(spark, tables_dir)
    return U.record_errors(U.judge_records(up), up)


def coerce_upload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.coerce_history_seen(_uploads(spark, tables_dir))


def late_trace_report(spark: SparkSession, tables_dir: str, lateness_hours: int = 48) -> DataFrame:
    up = _uploads(spark, tables_dir)
    return U.late_records(U.valid_records(U.judge_records(up)), up, lateness_hours * 3600)
