"""Loading: base table, lookup, landing copy, marts build, reports and the full refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators import marts as M
from wordlake.operators import reports as R
from wordlake.operators.quality import enforce_quality_gate, quality_gate
from wordlake.operators.staging import DEFAULT_FILE_NAME, name_languages, stage_traces, with_event_time
from wordlake.functions import row_uuid
from wordlake.plans.inputs import language_codes, raw_traces
from wordlake.plans.runs import resolve_warehouse
from wordlake.schemas import BASE_TRACE_SCHEMA, RAW_TRACE_NAMES
from wordlake.sinks.landing import land_raw_once as land_csv_once
from wordlake.sinks.tables import ensure_table, write_table
from wordlake.sources.tables import read_table, table_exists

BASE_TABLE = "practice_traces_base"
LOOKUP_TABLE = "language_codes"
STAGING_TABLE = "stg_traces"
MART_TABLES = ["daily_language_activity", "user_learning_language", "user_summary"]
TASK_ROWS = 1_000_000  # about the most base rows that one writer task gets
REPORT_TABLES = ["language_share", "accuracy_summary", "accuracy_density", "practice_trend"]


def write_base_rows(
    spark: SparkSession, raw: DataFrame, warehouse: str, file_name: str | Column = DEFAULT_FILE_NAME, extra: tuple[str, ...] = ()
) -> str:
    """Full refresh of the base table from 12-column trace rows, keeping any ``extra`` columns in front.

    Rows are range-partitioned on (event_dt, learning_language, ui_language) and a
    hash of the row, so a very large day or language pair is split over several
    writer tasks, and sorted within each task, so every file is ordered by the two language codes.  The random row id
    is added after the shuffle, keeping the shuffled data deterministic for
    task retries.
    """
    ensure_table(spark, warehouse, BASE_TABLE, BASE_TRACE_SCHEMA, partition_by=["event_dt"])
    keys = ["event_dt", "learning_language", "ui_language"]
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-raw.count() // TASK_ROWS))
    named = raw.select(*extra, F.lit(file_name).alias("filename"), *RAW_TRACE_NAMES)
    timed = with_event_time(named).repartitionByRange(n, *keys, F.xxhash64(*named.columns))
    base = timed.sortWithinPartitions(*keys).select(
        *extra, row_uuid().alias("unique_row_id"), "filename", *RAW_TRACE_NAMES, "event_ts", "event_dt"
    )
    return write_table(base, warehouse, BASE_TABLE, partition_by=["event_dt"])


def load_base_traces(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, file_name: str = DEFAULT_FILE_NAME
) -> DataFrame:
    """Load ``practice_traces`` into the base table and return the stored rows."""
    wh = resolve_warehouse(spark, warehouse, "load_base_traces")
    write_base_rows(spark, raw_traces(spark, tables_dir), wh, file_name)
    return read_table(spark, wh, BASE_TABLE)


def base_layout(base: DataFrame) -> DataFrame:
    """Rows and data files per event_dt partition of a stored base table."""
    return base.select("event_dt", F.col("_metadata.file_path").alias("_file")).groupBy("event_dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").alias("files")
    )


def partition_layout(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = resolve_warehouse(spark, warehouse, "partition_layout")
    if not table_exists(spark, wh, BASE_TABLE) or warehouse is None:
        write_base_rows(spark, raw_traces(spark, tables_dir), wh)
    return base_layout(read_table(spark, wh, BASE_TABLE))


def load_language_codes(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the lookup (unchanged strings) as the table the marts join to."""
    wh = resolve_warehouse(spark, warehouse, "load_language_codes")
    lookup = language_codes(spark, tables_dir).select(
        F.col("language_cd").cast("string"), F.col("language_desc").cast("string")
    )
    write_table(lookup.coalesce(1), wh, LOOKUP_TABLE)
    return read_table(spark, wh, LOOKUP_TABLE)


def build_marts_from(spark: SparkSession, base: DataFrame, lookup: DataFrame, warehouse: str) -> DataFrame:
    """Quality gate on the whole base table, then staging and the three marts.

    Raises ``QualityGateError`` before any write when a check fails.  Each
    model is written as a new snapshot and read back, so later models start
    from stored data rather than recomputing the lineage.
    """
    enforce_quality_gate(quality_gate(base))
    write_table(stage_traces(base), warehouse, STAGING_TABLE)
    write_marts(spark, lookup, warehouse)
    return table_counts(spark, warehouse, [STAGING_TABLE] + MART_TABLES)


def write_marts(spark: SparkSession, lookup: DataFrame, warehouse: str) -> None:
    """Build the three marts from the stored staging table."""
    named = name_languages(read_table(spark, warehouse, STAGING_TABLE), lookup)
    write_table(M.daily_language_activity(named), warehouse, "daily_language_activity")
    write_table(M.build_pairs(named), warehouse, "user_learning_language")
    pairs = read_table(spark, warehouse, "user_learning_language")
    write_table(M.user_summary(pairs), warehouse, "user_summary")


def table_counts(spark: SparkSession, warehouse: str, names: list[str], label: str = "table_name") -> DataFrame:
    rows = [(n, read_table(spark, warehouse, n).count()) for n in names]
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def build_marts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the base table, then gate, stage and build the marts as stored tables."""
    wh = resolve_warehouse(spark, warehouse, "build_marts")
    if not table_exists(spark, wh, BASE_TABLE):
        write_base_rows(spark, raw_traces(spark, tables_dir), wh)
    return build_marts_from(spark, read_table(spark, wh, BASE_TABLE), language_codes(spark, tables_dir), wh)


class MissingMartError(RuntimeError):
    """A report needs a mart that is not stored."""


def reports_from_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the four dashboard report tables from the stored marts."""
    missing = [m for m in ["daily_language_activity", "user_learning_language"] if not table_exists(spark, warehouse, m)]
    if missing:
        raise MissingMartError(f"required mart(s) missing: {', '.join(missing)}")
    pairs = read_table(spark, warehouse, "user_learning_language")
    daily = read_table(spark, warehouse, "daily_language_activity")
    write_table(R.language_share(R.users_by_language(pairs)), warehouse, "language_share")
    samples = R.accuracy_samples(pairs)
    write_table(R.accuracy_summary(samples), warehouse, "accuracy_summary")
    write_table(R.accuracy_density(samples), warehouse, "accuracy_density")
    trend = R.practice_trend(R.daily_practices_per_user(daily), R.language_domain(pairs))
    write_table(trend, warehouse, "practice_trend")
    return table_counts(spark, warehouse, REPORT_TABLES, label="report_name")


def dashboard_reports(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the report tables.  A given warehouse must hold the marts; without one they are built first."""
    wh = resolve_warehouse(spark, warehouse, "dashboard_reports")
    if warehouse is None:
        build_marts(spark, tables_dir, wh)
    return reports_from_marts(spark, wh)


def land_raw_once(spark: SparkSession, tables_dir: str, landing: str | None = None) -> DataFrame:
    """Land ``practice_traces`` as CSV unless the landing folder holds a completed copy."""
    path = landing or f"{resolve_warehouse(spark, None, 'land_raw_once')}/landing/practice_traces"
    written, rows = land_csv_once(spark, raw_traces(spark, tables_dir), path)
    return spark.createDataFrame([(written, rows)], "written boolean, rows bigint")


def refresh_all(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land once, load the base table, gate, and rebuild staging and the marts."""
    wh = resolve_warehouse(spark, warehouse, "refresh_all")
    raw = raw_traces(spark, tables_dir)
    land_csv_once(spark, raw, f"{wh}/landing/practice_traces")
    write_base_rows(spark, raw, wh)
    base = read_table(spark, wh, BASE_TABLE)
    build_marts_from(spark, base, language_codes(spark, tables_dir), wh)
    return table_counts(spark, wh, [BASE_TABLE, STAGING_TABLE] + MART_TABLES).select(
        F.when(F.col("table_name") == BASE_TABLE, F.lit("base_traces")).otherwise(F.col("table_name")).alias(
            "table_name"
        ),
        "row_count",
    )
