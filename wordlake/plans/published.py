"""Loading the trace archives that the dataset manifests name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wordlake.plans.loads import BASE_TABLE, write_base_rows
from wordlake.plans.runs import resolve_warehouse
from wordlake.schemas import BASE_TRACE_NAMES
from wordlake.sinks.tables import write_table
from wordlake.sources.archives import named_archives, unpack_archives
from wordlake.sources.manifests import manifest_file_ids
from wordlake.sources.tables import read_input, read_table

UNREADABLE_TABLE = "unreadable_files"


def load_archives(spark: SparkSession, manifests: DataFrame, published: DataFrame, warehouse: str) -> DataFrame:
    """Unzip every named file into the base table, as a full refresh, and report the unreadable ones.

    Files without a fault load even if others have one.  The report, table
    ``unreadable_files``, holds ``file_id``, ``filename`` and ``problem``.
    """
    unpacked = unpack_archives(named_archives(manifest_file_ids(manifests), published)).persist(StorageLevel.DISK_ONLY)
    try:
        faults = unpacked.where(F.col("problem").isNotNull()).select("file_id", "filename", "problem")
        write_table(faults, warehouse, UNREADABLE_TABLE)
        rows = unpacked.where(F.col("problem").isNull())
        write_base_rows(spark, rows, warehouse, F.regexp_replace("filename", r"\.gz$", ""), extra=("file_id",))
    finally:
        unpacked.unpersist()
    return read_table(spark, warehouse, BASE_TABLE).select("file_id", *BASE_TRACE_NAMES)


def ingest_published_files(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """From dataset manifests to base rows: find the trace archives, unzip them, load their records."""
    wh = resolve_warehouse(spark, warehouse, "ingest_published_files")
    return load_archives(spark, read_input(spark, tables_dir, "dataset_manifests"), read_input(spark, tables_dir, "published_files"), wh)
