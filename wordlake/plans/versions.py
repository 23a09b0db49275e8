"""Keeping the base table's versions and files in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.plans.runs import resolve_warehouse
from wordlake.plans.uploads import strict_records
from wordlake.schemas import BASE_TRACE_SCHEMA
from wordlake.sinks.versions import VersionedTable
from wordlake.sources import uploads as U
from wordlake.sources.tables import read_input


def versioned_base(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, BASE_TRACE_SCHEMA, "event_dt", ["learning_language", "ui_language"])


def utc_date(instant: str) -> F.Column:
    """UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def expire_table_versions(
    spark: SparkSession, tables_dir: str, keep: int = 2, in_use: tuple[int, ...] = (1,), warehouse: str | None = None
) -> DataFrame:
    """Load checked deliveries by the date they arrived, a version per date, then remove the old versions.

    The latest ``keep`` versions stay, and those that readers hold open.
    """
    table = versioned_base(spark, f"{resolve_warehouse(spark, warehouse, 'expire_table_versions')}/versioned_traces")
    uploads = read_input(spark, tables_dir, "checked_uploads")
    # A date whose deliveries hold no data record is a version too.
    dates = [r[0] for r in uploads.select(utc_date("upload_ts").alias("d")).distinct().orderBy("d").collect()]
    rows = U.to_base_rows(strict_records(uploads), extra=["upload_ts"]).withColumn("_load", utc_date("upload_ts"))
    made = table.append(rows, "_load", dates)
    counts = [table.read(n).count() for n in made]
    table.expire(keep, in_use)
    left = table.versions()
    return spark.createDataFrame(
        [(n, d, c, n not in left) for n, d, c in zip(made, dates, counts, strict=True)],
        "version_no bigint, upload_dt date, row_count bigint, removed boolean")


def compact_base_table(spark: SparkSession, tables_dir: str, target_size: int = 128 << 20, warehouse: str | None = None) -> DataFrame:
    """Append every checked delivery with files of its own, then merge the small files of each event date."""
    table = versioned_base(spark, f"{resolve_warehouse(spark, warehouse, 'compact_base_table')}/versioned_traces")
    rows = U.to_base_rows(strict_records(read_input(spark, tables_dir, "checked_uploads")), extra=["file_name", "upload_ts"])
    table.append(rows.withColumn("_load", F.sha1(F.concat_ws("@", "file_name", F.unix_micros("upload_ts").cast("string")))), "_load")
    per_date = lambda: table.files().groupBy("event_dt").agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"))
    before = spark.createDataFrame(per_date().collect(), "event_dt date, row_count bigint, files_before bigint")
    table.compact(target_size)
    after = per_date().select(F.col("event_dt").alias("_dt"), F.col("files").alias("files_after"))
    return before.join(after, F.col("event_dt").eqNullSafe(F.col("_dt"))).select("event_dt", "row_count", "files_before", "files_after")
