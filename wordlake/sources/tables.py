"""Reading the input tables and the stored snapshot tables.

Stored tables are folders of snapshots (see ``wordlake.sinks.tables``); a reader
takes the newest snapshot whose write committed (it holds ``_SUCCESS``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wordlake.sources import fs


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def schema_path(snapshot: str) -> str:
    """Where the schema of a snapshot is stored: beside its folder, under a name that no reader takes for data."""
    table, name = snapshot.rsplit("/", 1)
    return f"{table}/_schemas/{name}.json"


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """One snapshot with the columns and types it was written with, even if it holds no rows."""
    schema = T.StructType.fromJson(json.loads(fs.read_text(spark, schema_path(snapshot))))
    return spark.read.schema(schema).option("basePath", snapshot).parquet(snapshot)


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest committed snapshot of a stored table, or None."""
    names = [n for n in fs.list_names(spark, table_path) if n.startswith("v=")]
    for name in sorted(names, reverse=True):
        snap = f"{table_path}/{name}"
        if fs.exists(spark, f"{snap}/_SUCCESS"):
            return snap
    return None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return latest_snapshot(spark, f"{root}/{name}") is not None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current contents of stored table ``name`` under ``root``."""
    snap = latest_snapshot(spark, f"{root}/{name}")
    if snap is None:
        raise FileNotFoundError(f"table {name!r} has no committed snapshot under {root}")
    return read_snapshot(spark, snap)
