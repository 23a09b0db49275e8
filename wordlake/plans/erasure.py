"""Erasing learners from every stored table, as a deletion request demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators.differences import key_differences
from wordlake.operators.staging import stage_traces
from wordlake.plans.inputs import language_codes, raw_traces
from wordlake.plans.loads import BASE_TABLE, MART_TABLES, STAGING_TABLE, write_base_rows, write_marts
from wordlake.plans.runs import resolve_warehouse
from wordlake.sinks.tables import drop_old_snapshots, write_table
from wordlake.sources import fs
from wordlake.sources.tables import latest_snapshot, read_snapshot, read_table

MART_KEYS = {
    "daily_language_activity": ["event_dt", "learning_language"],
    "user_learning_language": ["user_id", "learning_language"],
    "user_summary": ["user_id"],
}
TABLES = [BASE_TABLE, STAGING_TABLE, *MART_TABLES]


class CopiesLeftError(RuntimeError):
    """Older copies that still hold erased learners, which this process didn't write and may not delete."""


def busiest_learner(raw: DataFrame) -> list[str]:
    """The learner with the most rows, the first by code point on a tie; none in an empty table."""
    counted = raw.where("user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
    return [r["user_id"] for r in counted.limit(1).collect()]


def erase_from_tables(spark: SparkSession, user_ids: list[str], lookup: DataFrame, warehouse: str) -> DataFrame:
    """Rewrite the base table, staging and the marts without the given learners.

    Base rows that stay keep their ids; marts are counted anew from them.  Every step writes a new snapshot, so a run
    that stopped can be run again.  Earlier snapshots are deleted at the end; ``CopiesLeftError`` names those, and a
    landed raw copy, that this process may not delete.  Returns per table the rows before and after, and the rows whose
    key stays with other values.
    """
    before = {name: read_snapshot(spark, latest_snapshot(spark, f"{warehouse}/{name}")) for name in TABLES}
    erased = F.broadcast(spark.createDataFrame([(u,) for u in user_ids], "user_id string").distinct())
    base = before[BASE_TABLE]
    kept = base.join(erased, "user_id", "left_anti").select(*base.columns)
    # Stored files hold few dates each, so they are rewritten where they are read, without a shuffle.
    write_table(kept, warehouse, BASE_TABLE, partition_by=["event_dt"], sort_within=["event_dt", "learning_language", "ui_language"])
    write_table(stage_traces(read_table(spark, warehouse, BASE_TABLE)), warehouse, STAGING_TABLE)
    write_marts(spark, lookup, warehouse)
    rows = []
    for name in TABLES:
        after = read_table(spark, warehouse, name)
        # Base and staged rows are copied as they are, so only the marts can hold changed rows.
        changed = key_differences(before[name], after, MART_KEYS[name]).agg(F.sum("changed")).first()[0] if name in MART_KEYS else 0
        rows.append(("base_traces" if name == BASE_TABLE else name, before[name].count(), after.count(), changed or 0))
    left = [path for name in TABLES for path in drop_old_snapshots(spark, warehouse, name)]
    left += [path for path in [f"{warehouse}/landing"] if fs.exists(spark, path)]
    if left:
        raise CopiesLeftError(f"erased learners remain in {', '.join(left)}")
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")


def erase_learners(spark: SparkSession, tables_dir: str, user_ids: list[str] | None = None, warehouse: str | None = None) -> DataFrame:
    """Store the base table, staging and marts, then erase learners from them; by default the one with the most rows."""
    wh = resolve_warehouse(spark, warehouse, "erase_learners")
    raw, lookup = raw_traces(spark, tables_dir), language_codes(spark, tables_dir)
    if latest_snapshot(spark, f"{wh}/{MART_TABLES[-1]}") is None:
        write_base_rows(spark, raw, wh)
        write_table(stage_traces(read_table(spark, wh, BASE_TABLE)), wh, STAGING_TABLE)
        write_marts(spark, lookup, wh)
    return erase_from_tables(spark, busiest_learner(raw) if user_ids is None else user_ids, lookup, wh)
