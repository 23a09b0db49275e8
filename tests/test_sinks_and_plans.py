"""Stored tables, landing, CSV round trips, quality gate and plan shapes."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import norm
from wordlake.operators.quality import QualityGateError, duplicate_trace_groups
from wordlake.plans import loads, marts
from wordlake.schemas import RAW_TRACE_NAMES
from wordlake.sinks.landing import IncompleteLandingError, land_raw_once
from wordlake.sinks.tables import write_table
from wordlake.sources.csv import read_trace_csv, write_trace_csv
from wordlake.sources.tables import read_input, read_table


def multiset(df):
    from collections import Counter

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_land_once_then_skip(spark, tiny, tmp_path):
    raw = read_input(spark, tiny, "practice_traces")
    path = str(tmp_path / "landing")
    assert land_raw_once(spark, raw, path) == (True, raw.count())
    assert land_raw_once(spark, raw, path) == (False, raw.count())
    back = read_trace_csv(spark, path)
    # Empty strings come back as NULL; everything else is byte for byte.
    expect = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes])
    assert multiset(back) == multiset(expect)


def test_land_into_empty_folder_and_refuse_partial(spark, tiny, tmp_path):
    raw = read_input(spark, tiny, "practice_traces").limit(5)
    empty = tmp_path / "empty"
    empty.mkdir()
    assert land_raw_once(spark, raw, str(empty))[0] is True
    partial = tmp_path / "partial"
    partial.mkdir()
    (partial / "part-0.csv").write_text("x")
    with pytest.raises(IncompleteLandingError):
        land_raw_once(spark, raw, str(partial))


def test_gzip_round_trip(spark, tiny, tmp_path):
    raw = read_input(spark, tiny, "practice_traces")
    path = str(tmp_path / "gz")
    write_trace_csv(raw.repartition(3), path, compression="gzip")
    back = read_trace_csv(spark, path)
    assert list(back.columns) == RAW_TRACE_NAMES
    expect = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes])
    assert multiset(back) == multiset(expect)


def test_full_refresh_drops_old_dates_and_failed_write_keeps_table(spark, tiny, tmp_path):
    wh = str(tmp_path / "wh")
    raw = read_input(spark, tiny, "practice_traces").where("timestamp is not null")
    loads.write_base_rows(spark, raw, wh)
    first_day = raw.select(F.min("timestamp")).first()[0]
    later = raw.where(F.col("timestamp") > first_day + 86400 * 3)
    loads.write_base_rows(spark, later, wh)
    base = read_table(spark, wh, loads.BASE_TABLE)
    assert base.count() == later.count()
    # A write that fails mid-job leaves the previous snapshot as the table.
    bad = later.select(*[F.col(c) for c in RAW_TRACE_NAMES]).withColumn(
        "timestamp", F.when(F.rand() < 2, F.raise_error("boom")).cast("bigint")
    )
    with pytest.raises(Exception):
        loads.write_base_rows(spark, bad, wh)
    assert read_table(spark, wh, loads.BASE_TABLE).count() == later.count()


def test_partition_layout(spark, tiny, tmp_path):
    layout = loads.partition_layout(spark, tiny, str(tmp_path / "wh"))
    raw = read_input(spark, tiny, "practice_traces")
    assert layout.agg(F.sum("rows")).first()[0] == raw.count()
    assert layout.where("files < 1").count() == 0
    base = read_table(spark, str(tmp_path / "wh"), loads.BASE_TABLE)
    # Rows inside every file are ordered by the two language codes.
    per_file = base.select(F.col("_metadata.file_path").alias("f"), "learning_language", "ui_language").collect()
    files = {}
    for r in per_file:
        files.setdefault(r["f"], []).append((r["learning_language"] is not None, r["learning_language"] or "", r["ui_language"] is not None, r["ui_language"] or ""))
    assert all(v == sorted(v) for v in files.values())


def test_quality_gate_blocks_mart_writes(spark, tiny, tmp_path):
    wh = str(tmp_path / "wh")
    raw = read_input(spark, tiny, "practice_traces")
    loads.write_base_rows(spark, raw.withColumn("user_id", F.when(F.monotonically_increasing_id() == 0, None).otherwise(F.col("user_id"))), wh)
    base = read_table(spark, wh, loads.BASE_TABLE)
    with pytest.raises(QualityGateError):
        loads.build_marts_from(spark, base, read_input(spark, tiny, "language_codes"), wh)
    from wordlake.sources.tables import table_exists

    assert not table_exists(spark, wh, loads.STAGING_TABLE)
    assert not any(table_exists(spark, wh, m) for m in loads.MART_TABLES)


def test_missing_mart_fails_reports(spark, tmp_path):
    with pytest.raises(loads.MissingMartError, match="daily_language_activity"):
        loads.reports_from_marts(spark, str(tmp_path / "nothing"))


def test_plan_pushes_cohort_filter_and_broadcasts_lookup(spark, tiny):
    plan = marts.daily_language_activity(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ui_language), EqualTo(ui_language,en)]" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "lexeme_string" not in scan and "p_recall" not in scan


def test_top_k_uses_partial_group_limit(spark, tiny):
    from wordlake.plans import activity

    plan = activity.top_users_by_practices(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_write_table_snapshots(spark, tmp_path):
    df = spark.range(5)
    write_table(df, str(tmp_path), "t")
    write_table(spark.range(3), str(tmp_path), "t")
    assert read_table(spark, str(tmp_path), "t").count() == 3


def test_one_hot_language_pair_is_written_by_several_tasks(spark, tiny, tmp_path):
    hot = {"timestamp": F.lit(1_709_510_400), "learning_language": F.lit("es"), "ui_language": F.lit("en")}
    raw = read_input(spark, tiny, "practice_traces").withColumns(hot)
    loads.write_base_rows(spark, raw, str(tmp_path))
    files = [f for f in tmp_path.rglob("*.parquet") if "event_dt=2024-03-04" in str(f)]
    assert len(files) > 1


def test_large_inputs_land_as_many_csv_files(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr("wordlake.sources.csv.FILE_ROWS", 500)
    raw, path = read_input(spark, tiny, "practice_traces").limit(1800).coalesce(1), str(tmp_path / "csv")
    write_trace_csv(raw, path)
    assert len([n for n in os.listdir(path) if n.startswith("part-")]) == 4
    assert read_trace_csv(spark, path).count() == 1800


def test_copies_are_counted_in_tasks_of_bounded_size(spark, tiny, monkeypatch):
    monkeypatch.setattr("wordlake.operators.quality.ROWS_PER_TASK", 100)
    raw = read_input(spark, tiny, "practice_traces").limit(1000).cache()
    found = duplicate_trace_groups(raw.union(raw))
    assert found.rdd.getNumPartitions() == 21
    assert found.agg({"copies": "sum"}).first()[0] == 2000
    raw.unpersist()


def test_a_larger_base_table_is_written_by_more_tasks(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "TASK_ROWS", 100)
    base = loads.load_base_traces(spark, tiny, str(tmp_path))
    tasks = base.select(F.regexp_extract(F.col("_metadata.file_path"), r"part-(\d+)", 1)).distinct().count()
    assert base.count() > 2000 and tasks > 16
