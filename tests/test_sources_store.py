"""Tables kept current per source: stops, replays and newer deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wordlake.operators import marts as M
from wordlake.plans import incremental as I
from wordlake.sinks import sources as S

LOOKUP = [("es", "Spanish"), ("fr", "French")]


def delivery(spark, file_name, day, lines):
    """Made-up trace records of one delivered file; each line is (user, language, interface, word) or a broken record."""
    header = ",".join(f"c{i}" for i in range(12))
    records = [header] + [
        line if isinstance(line, str) else f"1.0,{1709510400 + i},5,{line[0]},{line[1]},{line[2]},{line[3]},tag,4,2,1,1"
        for i, line in enumerate(lines)
    ]
    ts = dt.datetime(2024, 3, day, 12)
    rows = [(file_name, ts, i + 1, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, upload_ts timestamp, record_no bigint, record string")


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "language_cd string, language_desc string")


def apply_daily(table, uploads, lookup):
    sources = uploads.select(*[c.alias(n) for n, c in I._file_tags().items()])
    return table.apply(I.daily_source_rows(I.latest_batch(uploads), lookup), sources)


def practices(table):
    return {r["learning_language"]: r["practices_completed"] for r in table.read().collect()}


def test_a_stop_between_any_two_steps_loses_nothing(spark, tmp_path, lookup, monkeypatch):
    table = I.daily_activity_table(spark, str(tmp_path))
    assert apply_daily(table, delivery(spark, "a", 1, [("u", "es", "en", "w")]), lookup)
    before = table.read()
    second = delivery(spark, "b", 2, [("u", "es", "en", "w"), ("v", "fr", "en", "w")])
    writes = ["sources", "rows", "touched", "result", "complete"]
    for step in writes:
        with monkeypatch.context() as patch:
            write = S.Attempt.write

            def stop(self, dataset, *args, step=step, write=write):
                if dataset == step:
                    raise InterruptedError
                return write(self, dataset, *args)

            def not_completed(self):
                raise InterruptedError

            patch.setattr(S.Attempt, "write", stop)
            patch.setattr(S.Attempt, "complete", not_completed)
            with pytest.raises(InterruptedError):
                apply_daily(table, second, lookup)
        assert practices(table) == {"Spanish": 1}
    assert apply_daily(table, second, lookup)
    assert practices(table) == {"Spanish": 2, "French": 1}
    assert not apply_daily(table, second, lookup)
    # A frame read earlier still gives the table as it was.
    assert [r["practices_completed"] for r in before.collect()] == [1]


def test_newer_delivery_without_cohort_rows_takes_the_old_ones_place(spark, tmp_path, lookup):
    table = I.daily_activity_table(spark, str(tmp_path))
    apply_daily(table, delivery(spark, "a", 1, [("u", "es", "en", "w")]), lookup)
    apply_daily(table, delivery(spark, "b", 1, [("u", "fr", "en", "w")]), lookup)
    apply_daily(table, delivery(spark, "a", 2, [("u", "es", "de", "w")]), lookup)
    assert practices(table) == {"French": 1}
    # An older delivery that comes late changes nothing.
    assert not apply_daily(table, delivery(spark, "a", 1, [("u", "es", "en", "w")]), lookup)
    assert practices(table) == {"French": 1}


def test_only_touched_pairs_are_written_again(spark, tmp_path, lookup):
    table = I.user_language_table(spark, str(tmp_path))
    for name, lines in [("a", [("u", "es", "en", "w"), (f"v", "fr", "en", "w")]), ("b", [("u", "es", "en", "x")])]:
        uploads = delivery(spark, name, 1, lines)
        table.apply(I.word_peaks(I.latest_batch(uploads), lookup), uploads.select(*[c.alias(n) for n, c in I._file_tags().items()]))
    written = spark.read.parquet(f"{tmp_path}/result").groupBy("attempt").count().orderBy("attempt").collect()
    assert [r["count"] for r in written] == [2, 1]
    seen = {(r["user_id"], r["learning_language"]): r["user_history_seen"] for r in table.read().collect()}
    assert seen == {("u", "Spanish"): 8, ("v", "French"): 4}


def test_a_delivery_without_valid_rows_is_recorded_and_replaces_its_file(spark, tmp_path):
    first = delivery(spark, "a", 1, [("u", "es", "en", "w")])
    broken = delivery(spark, "a", 2, ["not a record"])
    one_by_one, at_once = str(tmp_path / "one"), str(tmp_path / "all")
    I.merge_current_traces(spark, first, one_by_one)
    assert I.merge_current_traces(spark, broken, one_by_one).count() == 0
    assert I.merge_current_traces(spark, first.unionAll(broken), at_once).count() == 0
    quarantine = I.stored_quarantine(S.SourceStore(spark, one_by_one)).collect()
    assert [r["record"] for r in quarantine] == ["not a record"]
    loads = str(tmp_path / "loads")
    for _ in range(2):
        counts = sorted((r["rows_loaded"], r["rows_quarantined"]) for r in I.resume_load(spark, first.unionAll(broken), loads).collect())
        assert counts == [(0, 1), (1, 0)]
    assert S.SourceStore(spark, loads).begin(first.unionAll(broken).withColumns(I._delivery_tags())) is None


def test_null_dates_and_null_keys_are_kept_current(spark, tmp_path):
    rows = spark.createDataFrame([(None, None, "u", "w", "s", 0)], "event_dt date, learning_language string, user_id string, lexeme_id string, _source string, _version bigint")
    table = S.DerivedTable(spark, str(tmp_path), ["event_dt"], "event_dt", M.daily_language_activity)
    table.apply(rows, rows)
    table.apply(rows.withColumn("_source", F.lit("t")), rows.withColumn("_source", F.lit("t")))
    assert [tuple(r) for r in table.read().collect()] == [(None, None, 2, 1, 1)]
