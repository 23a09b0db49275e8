"""Upload record judging against a brute-force Python CSV parser."""

import csv
import datetime as dt
import io
import math
import re
from collections import Counter

import pytest

from tests.helpers import norm
from wordlake.plans import uploads as UP
from wordlake.plans.incremental import merge_current_traces
from wordlake.sources import uploads as U

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
SPECIAL = re.compile(r"^[+-]?(?:NaN|Infinity)$")
KINDS = ["d", "i", "i", "s", "s", "s", "s", "s", "i", "i", "i", "i"]


def brute_reason(record):
    rows = list(csv.reader(io.StringIO(record)))
    if len(rows) != 1 or len(rows[0]) != 12:
        return "field_count"
    for kind, f in zip(KINDS, rows[0]):
        t = f.strip()
        if t == "" or kind == "s":
            continue
        if kind == "i" and not (INT.match(t) and -(2**63) <= int(t) < 2**63):
            return "bad_value"
        if kind == "d" and not (DEC.match(t) or SPECIAL.match(t)):
            return "bad_value"
    return None


def make_uploads(spark, records):
    ts = dt.datetime(2024, 3, 5, 12, 0, 0)
    rows = [("traces/000/f.csv", ts, i + 1, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, upload_ts timestamp, record_no bigint, record string")


HEADER = "p_recall,timestamp,delta,user_id,learning_language,ui_language,lexeme_id,lexeme_string,history_seen,history_correct,session_seen,session_correct"

# Made-up delivered records covering quoting, empty fields and each kind of fault.
ODD_RECORDS = [
    HEADER,
    '1.0,1709533212,10,u:a,es,en,abc,"a, ""b""/a<n>",3,2,1,1',
    ',1709533212,10,u:a,es,en,abc,plain,3,2,1,1',
    '1.0,1709533212,10,,es,en,abc,plain,3,2,1,1',
    'NaN,1709533212,10,u:a,es,en,abc,plain, 3 ,2,1,1',
    '1.0,2024-03-05T10:00:00Z,10,u:a,es,en,abc,plain,3,2,1,1',
    '1.0,1709533212,10,u:a,es,en,abc,plain,oops,2,1,1',
    '1.0,1709533212,10,u:a,es,en,abc,plain,3,2,1',
    '1.0,1709533212,10,u:a,es,en,abc,plain,3,2,1,1,extra',
    '1.0,1709533212,10,u:a,es,en,abc,"two\nlines",3,2,1,1',
    "",
    HEADER,
    '1.5e-1,1709533212,10,u:a,es,en,abc,"   ",3,2,1,1',
]


def test_judge_matches_brute_force_on_odd_records(spark):
    up = make_uploads(spark, ODD_RECORDS)
    got = {r["record_no"]: r["reason"] for r in U.judge_records(up).collect()}
    want = {i + 1: brute_reason(r) for i, r in enumerate(ODD_RECORDS) if i > 0 and r.strip() != ""}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_judge_matches_brute_force_on_tables(spark, data_root, scale):
    up = spark.read.parquet(f"{data_root}/{scale}/trace_uploads.parquet")
    got = {(r[0], r[1], r[2]): r[3] for r in U.judge_records(up).select("file_name", "upload_ts", "record_no", "reason").collect()}
    want = {}
    for r in up.collect():
        if r["record_no"] == 1 or r["record"].strip() == "":
            continue
        want[(r["file_name"], r["upload_ts"], r["record_no"])] = brute_reason(r["record"])
    assert got == want


def test_typed_values_and_unquoting(spark):
    up = make_uploads(spark, ODD_RECORDS)
    rows = {r["record_no"]: r for r in U.judge_records(up).collect()}
    assert rows[2]["lexeme_string"] == 'a, "b"/a<n>'
    assert rows[3]["p_recall"] is None and rows[3]["timestamp"] == 1709533212
    assert rows[4]["user_id"] is None
    assert math.isnan(rows[5]["p_recall"]) and rows[5]["history_seen"] == 3
    assert rows[10]["lexeme_string"] == "two\nlines"
    assert rows[13]["p_recall"] == 0.15 and rows[13]["lexeme_string"] is None


def test_error_report_law_and_coerce(spark, tiny):
    rep = UP.upload_record_errors(spark, tiny).collect()
    assert all(r["data_records"] == r["valid_records"] + r["field_count_errors"] + r["value_errors"] for r in rep)
    co = UP.coerce_upload_counts(spark, tiny)
    assert co.where("not parsed and history_seen_filled <> 0.0").count() == 0


def test_strict_load_fails_without_writing(spark, tmp_path):
    up = make_uploads(spark, ODD_RECORDS)
    with pytest.raises(UP.MalformedUploadError):
        UP.strict_load(spark, up, str(tmp_path / "wh"))
    from wordlake.sources.tables import table_exists

    assert not table_exists(spark, str(tmp_path / "wh"), UP.BASE_TABLE) or UP.read_table(spark, str(tmp_path / "wh"), UP.BASE_TABLE).count() == 0


def test_quarantine_law(spark, tiny, tmp_path):
    wh = str(tmp_path / "wh")
    base = UP.quarantine_trace_uploads(spark, tiny, wh)
    q = UP.read_table(spark, wh, UP.QUARANTINE_TABLE)
    up = spark.read.parquet(f"{tiny}/trace_uploads.parquet")
    data = up.where("record_no <> 1 and trim(record) <> ''").count()
    assert base.count() + q.count() == data


def test_upsert_is_order_independent_and_idempotent(spark, tiny, tmp_path):
    up = spark.read.parquet(f"{tiny}/trace_uploads.parquet")
    once = merge_current_traces(spark, up, str(tmp_path / "a")).collect()
    deliveries = sorted({(r[0], r[1]) for r in up.select("file_name", "upload_ts").distinct().collect()}, key=lambda x: x[1])
    wh = str(tmp_path / "b")
    for fn, ts in deliveries:
        one = up.where((up.file_name == fn) & (up.upload_ts == ts))
        merge_current_traces(spark, one, wh)
    again = merge_current_traces(spark, up, wh).collect()
    # NaN recall values compare unequal as floats, so rows are compared normalised.
    assert Counter(tuple(norm(v) for v in r) for r in once) == Counter(tuple(norm(v) for v in r) for r in again)


def test_long_quoted_field_is_one_field(spark):
    tag = '"' + 'word, ""quoted""\n' * 2000 + '"'
    table = spark.createDataFrame([(2, f"a,{tag},b"), (3, f"a,{tag}x,b")], "record_no long, record string")
    rows = {r["record_no"]: r for r in U.split_records(table).collect()}
    assert rows[2]["_well_formed"] and rows[2]["_fields"] == ["a", tag, "b"]
    assert not rows[3]["_well_formed"]
