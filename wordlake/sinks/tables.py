"""Stored tables as committed snapshots.

A table is a folder ``<root>/<name>/`` holding one sub-folder per write,
``v=<sortable run id>``.  A write goes to a new snapshot folder; Spark's job
commit drops ``_SUCCESS`` in it only when every task finished, and readers take
the newest snapshot holding ``_SUCCESS``.  So a full refresh replaces every row
and every partition of the previous load, while a failed or killed write leaves
the previous complete table readable.  Older snapshots stay on storage for
rollback until ``drop_old_snapshots`` is called.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from wordlake.sources import fs
from wordlake.sources.tables import latest_snapshot, schema_path


_written: set[str] = set()  # snapshots of this process, the only ones it may delete


def new_snapshot_name() -> str:
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    repartition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the new current snapshot of table ``name``; returns its path.

    ``repartition_by`` hash-partitions before the write (one writer task per key
    group, few files per partition); ``sort_within`` orders rows inside each
    file so Parquet min/max statistics cluster on those columns.
    """
    spark, snapshot = df.sparkSession, new_snapshot_name()
    path = f"{root}/{name}/{snapshot}"
    # Partitioned files of a table without rows hold no schema, so it is stored beside them.
    fs.write_text(spark, schema_path(path), df.schema.json())
    out = df
    if repartition_by:
        out = out.repartition(*repartition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _written.add(path)
    writer.parquet(path)
    return path


def drop_old_snapshots(spark: SparkSession, root: str, name: str) -> list[str]:
    """Delete every snapshot of a table but the latest complete one.

    Only snapshots written by this process are deleted.  Returns the paths of older
    ones, which are left to the storage's owner.
    """
    current, left = latest_snapshot(spark, f"{root}/{name}"), []
    for snapshot in fs.list_names(spark, f"{root}/{name}"):
        path = f"{root}/{name}/{snapshot}"
        if not snapshot.startswith("v=") or path == current:
            continue
        if path in _written:
            fs.delete(spark, path)
        else:
            left.append(path)
    return sorted(left)


def ensure_table(spark: SparkSession, root: str, name: str, schema, partition_by: list[str] | None = None) -> None:
    """Create the namespace and an empty typed table if the table has no snapshot yet."""
    fs.mkdirs(spark, root)
    if latest_snapshot(spark, f"{root}/{name}") is None:
        write_table(spark.createDataFrame([], schema), root, name, partition_by=partition_by)
