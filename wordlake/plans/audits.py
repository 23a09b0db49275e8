"""Checks of incrementally kept marts against a full rebuild."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.operators import marts as M
from wordlake.operators.differences import key_differences
from wordlake.operators.staging import name_languages, stage_traces, with_event_time
from wordlake.plans.incremental import latest_batch, merge_user_learning_language, upsert_daily_activity
from wordlake.plans.inputs import language_codes, raw_traces
from wordlake.plans.runs import resolve_warehouse
from wordlake.schemas import RAW_TRACE_NAMES
from wordlake.sinks.tables import write_table
from wordlake.sources.tables import read_input, read_table

DIFFERENCES_TABLE = "mart_differences"
MART_KEYS = {"daily_language_activity": ["event_dt", "learning_language"], "user_learning_language": ["user_id", "learning_language"]}
KINDS = ["missing", "extra", "changed"]


def audit_marts(stored: dict[str, DataFrame], rebuilt: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Compare marts row by row and list every differing key in table ``mart_differences``.

    Returns per mart the rows of both builds and the differences by kind; the
    listing holds each differing key with its kind and number of rows.
    """
    found = []
    for name, key in MART_KEYS.items():
        keys = [F.col(c) if c in key else F.lit(None).cast(t).alias(c) for c, t in [("event_dt", "date"), ("user_id", "string"), ("learning_language", "string")]]
        found.append(key_differences(stored[name], rebuilt[name], key).select(F.lit(name).alias("mart_name"), *keys, "stored", "rebuilt", *KINDS))
    differences = reduce(DataFrame.unionByName, found).persist()
    try:
        kinds = F.explode(F.map_filter(F.create_map(*[x for k in KINDS for x in (F.lit(k), F.col(k))]), lambda _, n: n > 0))
        listing = differences.select("mart_name", "event_dt", "user_id", "learning_language", kinds.alias("kind", "row_count"))
        write_table(listing, warehouse, DIFFERENCES_TABLE)
        totals = differences.groupBy("mart_name").agg(*[F.sum(c).alias(f"{c}_rows") for c in ["stored", "rebuilt", *KINDS]])
        names = differences.sparkSession.createDataFrame([(n,) for n in MART_KEYS], "mart_name string")
        counts = [F.coalesce(f"{c}_rows", F.lit(0)).alias(f"{c}_rows") for c in ["stored", "rebuilt", *KINDS]]
        write_table(names.join(totals, "mart_name", "left").select("mart_name", *counts), warehouse, "mart_audit")
    finally:
        differences.unpersist()
    return read_table(names.sparkSession, warehouse, "mart_audit")


def rebuilt_marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both marts over the trace table and the latest delivery of every file together."""
    batch = latest_batch(read_input(spark, tables_dir, "trace_uploads")).select(*RAW_TRACE_NAMES)
    rows = with_event_time(raw_traces(spark, tables_dir).select(*RAW_TRACE_NAMES).unionByName(batch))
    named = name_languages(stage_traces(rows), language_codes(spark, tables_dir))
    return {"daily_language_activity": M.daily_language_activity(named), "user_learning_language": M.build_pairs(named)}


def audit_incremental_marts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the incremental marts up to date, then compare them with a full rebuild; neither mart changes."""
    wh = resolve_warehouse(spark, warehouse, "audit_incremental_marts")
    stored = {
        "daily_language_activity": upsert_daily_activity(spark, tables_dir, wh),
        "user_learning_language": merge_user_learning_language(spark, tables_dir, wh),
    }
    return audit_marts(stored, rebuilt_marts(spark, tables_dir), wh)
