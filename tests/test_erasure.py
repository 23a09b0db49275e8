"""Erasing learners, and the ingest stream's restart."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import norm
from wordlake.operators import marts as M
from wordlake.operators.staging import name_languages, stage_traces, with_event_time
from wordlake.plans import erasure, loads
from wordlake.plans.inputs import language_codes, raw_traces
from wordlake.schemas import RAW_TRACE_NAMES
from wordlake.sources import uploads as U
from wordlake.sources.tables import read_table
from wordlake.streaming.uploads import upload_ingest_stream


def multiset(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_erased_tables_equal_those_without_the_learner(spark, tiny, tmp_path):
    wh, raw, lookup = str(tmp_path), raw_traces(spark, tiny), language_codes(spark, tiny)
    report = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_learners(spark, tiny, warehouse=wh).collect()}
    gone = erasure.busiest_learner(raw)
    rest = raw.where(~F.col("user_id").isin(gone) | F.col("user_id").isNull())
    assert report["base_traces"] == (raw.count(), rest.count(), 0) and report["daily_language_activity"][2] > 0
    assert report["user_summary"][0] - report["user_summary"][1] == 1 and report["user_summary"][2] == 0
    named = name_languages(stage_traces(with_event_time(rest)), lookup)
    assert multiset(read_table(spark, wh, loads.BASE_TABLE).select(*RAW_TRACE_NAMES)) == multiset(rest.select(*RAW_TRACE_NAMES))
    assert multiset(read_table(spark, wh, "daily_language_activity")) == multiset(M.daily_language_activity(named))
    assert multiset(read_table(spark, wh, "user_learning_language")) == multiset(M.build_pairs(named))
    for name in erasure.TABLES:
        assert len([p for p in (tmp_path / name).iterdir() if p.name.startswith("v=")]) == 1
    ids = sorted(r[0] for r in read_table(spark, wh, loads.BASE_TABLE).select("unique_row_id").collect())
    again = erasure.erase_learners(spark, tiny, [*gone, "nobody"], wh).collect()
    assert all(r["rows_before"] == r["rows_after"] and r["rows_changed"] == 0 for r in again)
    assert ids == sorted(r[0] for r in read_table(spark, wh, loads.BASE_TABLE).select("unique_row_id").collect())
    # A landed copy of the raw rows still holds the learner, and is not this job's to delete.
    (tmp_path / "landing").mkdir()
    with pytest.raises(erasure.CopiesLeftError, match="landing"):
        erasure.erase_learners(spark, tiny, gone, wh)


def test_ingest_stream_resumes_without_doubling(spark, tiny, tmp_path):
    uploads = spark.read.parquet(f"{tiny}/trace_uploads.parquet")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first, second = uploads.randomSplit([0.5, 0.5], seed=4)
    first.repartition(2).write.parquet(landing)
    upload_ingest_stream(spark, landing, state, files_per_batch=1)
    second.coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        got = upload_ingest_stream(spark, landing, state, files_per_batch=1)
        assert multiset(got) == multiset(U.valid_records(U.judge_records(uploads)))
