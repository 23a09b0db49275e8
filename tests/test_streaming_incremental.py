"""Streaming restarts and incremental upserts end equal to the batch answers."""

from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import norm
from wordlake.operators import marts as M
from wordlake.operators.staging import name_languages, stage_traces, with_event_time
from wordlake.plans import activity, incremental
from wordlake.plans.inputs import language_codes
from wordlake.sources.tables import read_input
from wordlake.streaming import traces as ST


def ms(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_stream_resumes_after_stop(spark, tiny, tmp_path):
    raw = read_input(spark, tiny, "practice_traces")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.repartition(2).write.parquet(landing)
    lookup = language_codes(spark, tiny)
    ST.daily_activity_stream(spark, landing, lookup, state, files_per_batch=1)
    ST.session_windows_stream(spark, landing, state, files_per_batch=1)
    # More files land after the stop; the restarted jobs pick up only those.
    second.repartition(2).write.mode("append").parquet(landing)
    daily = ST.daily_activity_stream(spark, landing, lookup, state, files_per_batch=1)
    sessions = ST.session_windows_stream(spark, landing, state, files_per_batch=1)
    named = name_languages(stage_traces(with_event_time(raw)), lookup)
    assert ms(daily) == ms(M.daily_language_activity(named))
    assert ms(sessions) == ms(activity.practice_sessions(spark, tiny))


def test_stream_dedup_emits_each_row_once(spark, tiny, tmp_path):
    raw = read_input(spark, tiny, "practice_traces")
    landing = str(tmp_path / "landing")
    raw.unionAll(raw.limit(50)).repartition(3).write.parquet(landing)
    out = ST.dedup_stream(spark, landing, str(tmp_path / "state"), files_per_batch=1)
    assert out.count() == raw.distinct().count()


def test_upsert_daily_equals_batch_over_union_and_is_idempotent(spark, tiny, tmp_path):
    wh = str(tmp_path / "wh")
    # Results are read from partitions a later run overwrites, so collect before re-running.
    got = ms(incremental.upsert_daily_activity(spark, tiny, wh))
    again = ms(incremental.upsert_daily_activity(spark, tiny, wh))
    batch = incremental.latest_batch(read_input(spark, tiny, "trace_uploads")).select(*read_input(spark, tiny, "practice_traces").columns)
    union = read_input(spark, tiny, "practice_traces").unionByName(batch)
    want = M.daily_language_activity(name_languages(stage_traces(with_event_time(union)), language_codes(spark, tiny)))
    assert got == ms(want) == again


def test_merge_pairs_equals_batch_over_union(spark, tiny, tmp_path):
    wh = str(tmp_path / "wh")
    got = ms(incremental.merge_user_learning_language(spark, tiny, wh))
    again = ms(incremental.merge_user_learning_language(spark, tiny, wh))
    batch = incremental.latest_batch(read_input(spark, tiny, "trace_uploads")).select(*read_input(spark, tiny, "practice_traces").columns)
    union = read_input(spark, tiny, "practice_traces").unionByName(batch)
    want = M.build_pairs(name_languages(stage_traces(with_event_time(union)), language_codes(spark, tiny)))
    assert got == ms(want) == again


def test_resume_upload_load_twice_loads_once(spark, tiny, tmp_path):
    wh = str(tmp_path / "wh")
    first = ms(incremental.resume_upload_load(spark, tiny, wh))
    second = incremental.resume_upload_load(spark, tiny, wh)
    assert ms(second) == first
    up = read_input(spark, tiny, "trace_uploads")
    data = up.where("record_no <> 1 and trim(record) <> ''").count()
    tot = second.agg(F.sum("rows_loaded"), F.sum("rows_quarantined")).first()
    assert tot[0] + tot[1] == data
