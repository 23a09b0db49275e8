"""Golden marts on a hand-made 13-record trace CSV (values worked out by hand)."""

import datetime as dt
from collections import Counter

import pytest

from wordlake.operators import marts as M
from wordlake.operators import reports as R
from wordlake.operators.staging import enrich_traces, name_languages, stage_traces
from wordlake.sources.csv import read_trace_csv

# Made-up traces: u1 crosses UTC midnight and repeats a row, u3 has a quoted
# line break and two codes missing from the lookup, u4-u6 fall outside the
# English-interface cohort, u7 has no word id.
GOLDEN_CSV = '''p_recall,timestamp,delta,user_id,learning_language,ui_language,lexeme_id,lexeme_string,history_seen,history_correct,session_seen,session_correct
1.0,1362095999,60,u1,es,en,L1,gato,4,3,1,1
0.5,1362096000,1,u1,es,en,L1,gato,6,2,2,1
1.0,1362096000,90,u1,es,en,L2,"a, ""b""",4,4,1,1
1.0,1362099600,30,u1,fr,en,L3,chat,2,2,1,1
1.0,1362099600,30,u1,fr,en,L3,chat,2,2,1,1
0.0,1362103200,30,u2,es,en,L1,gato,0,0,1,0
1.0,1362106800,30,u3,es,en,L2,"two
lines",10,9,1,1
1.0,1362110400,30,u3,nl,en,L4,kat,4,1,1,1
1.0,1362114000,30,u3,sv,en,L4,katt,2,2,1,1
1.0,1362117600,30,u4,en,es,L5,cat,5,5,1,1
1.0,1362117600,30,u5,de,EN,L6,Katze,5,5,1,1
1.0,1362117600,30,u6,de,,L6,Katze,5,5,1,1
1.0,1362121200,30,u7,es,en,,perro,5,1,1,1
'''

LOOKUP = [("en", "English"), ("es", "Spanish"), ("fr", "French"), ("de", "German"), ("it", "Italian"), ("pt", "Portuguese")]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    (d / "traces.csv").write_text(GOLDEN_CSV)
    raw = read_trace_csv(spark, str(d / "traces.csv"))
    base = enrich_traces(raw, "traces.csv")
    lookup = spark.createDataFrame(LOOKUP, "language_cd string, language_desc string")
    named = name_languages(stage_traces(base), lookup)
    return raw, base, named


def r6(x):
    return None if x is None else round(x, 6)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_csv_and_base(golden):
    raw, base, named = golden
    assert raw.count() == 13 and base.count() == 13 and named.count() == 10
    tags = {r["lexeme_string"] for r in raw.collect()}
    assert 'a, "b"' in tags and "two\nlines" in tags
    ids = [r["unique_row_id"] for r in base.collect()]
    assert len(set(ids)) == 13 and all(len(i) == 36 for i in ids)


def test_daily_with_rate(golden):
    _, _, named = golden
    daily = M.daily_language_activity(named)
    got = {(str(r[0]), r[1]): tuple(r[2:]) for r in daily.collect()}
    assert got == {
        ("2013-02-28", "Spanish"): (1, 1, 1),
        ("2013-03-01", "Spanish"): (5, 4, 2),
        ("2013-03-01", "French"): (2, 1, 1),
        ("2013-03-01", None): (2, 1, 1),
    }
    rates = {(r[0], str(r[1])): r[2] for r in R.daily_practices_per_user(daily).collect()}
    assert rates[("Spanish", "2013-03-01")] == 1.25 and rates[(None, "2013-03-01")] == 2.0


def test_user_language_pairs(golden):
    _, _, named = golden
    pairs = {(r[0], r[1]): (r[2], r[3], r6(r[4]), r[5], r[6], r[7]) for r in M.build_pairs(named).collect()}
    assert pairs == {
        ("u1", "Spanish"): (7, 10, 0.7, ts("2013-02-28 23:59:59"), ts("2013-03-01 00:00:00"), 1),
        ("u1", "French"): (2, 2, 1.0, ts("2013-03-01 01:00:00"), ts("2013-03-01 01:00:00"), 1),
        ("u2", "Spanish"): (0, 0, None, ts("2013-03-01 02:00:00"), ts("2013-03-01 02:00:00"), 1),
        ("u3", "Spanish"): (9, 10, 0.9, ts("2013-03-01 03:00:00"), ts("2013-03-01 03:00:00"), 1),
        ("u3", None): (2, 4, 0.5, ts("2013-03-01 04:00:00"), ts("2013-03-01 05:00:00"), 1),
        ("u7", "Spanish"): (1, 5, 0.2, ts("2013-03-01 07:00:00"), ts("2013-03-01 07:00:00"), 1),
    }


def test_user_summary(golden):
    _, _, named = golden
    users = {r[0]: (r[3], r[4], r6(r[5])) for r in M.user_summary(M.build_pairs(named)).collect()}
    assert users == {"u1": (2, 2, 0.75), "u2": (1, 1, None), "u3": (2, 1, 0.785714), "u7": (1, 1, 0.2)}


def test_share_summary_density(golden):
    _, _, named = golden
    pairs = M.build_pairs(named)
    share = {r["learning_language"]: (r["position"], r["users"], r["total_users"], r6(r["percent_of_total"])) for r in R.language_share(R.users_by_language(pairs)).collect()}
    assert share == {"Spanish": (1, 4, 6.0, 0.666667), None: (2, 1, 6.0, 0.166667), "French": (3, 1, 6.0, 0.166667)}
    samples = R.accuracy_samples(pairs)
    summ = {r[0]: tuple(r6(x) for x in r[2:]) for r in R.accuracy_summary(samples).collect()}
    assert summ == {
        "Spanish": (0.2, 0.45, 0.7, 0.8, 0.9),
        "French": (1.0, 1.0, 1.0, 1.0, 1.0),
        None: (0.5, 0.5, 0.5, 0.5, 0.5),
    }
    dens = {r["learning_language"]: (r6(r["bandwidth"]), r6(r["density"])) for r in R.accuracy_density(samples).where("grid_index = 100").collect()}
    assert dens == {"Spanish": (0.222252, 0.758179), "French": (1.06, 0.336736), None: (0.53, 0.752721)}


def test_repeating_rows_doubles_practices_only(golden):
    _, _, named = golden
    once = {(r[0], r[1]): tuple(r[2:]) for r in M.daily_language_activity(named).collect()}
    twice = {(r[0], r[1]): tuple(r[2:]) for r in M.daily_language_activity(named.unionAll(named)).collect()}
    assert {k: (v[0] * 2, v[1], v[2]) for k, v in once.items()} == twice
    assert Counter(M.build_pairs(named).collect()) == Counter(M.build_pairs(named.unionAll(named)).collect())


def test_new_york_session_gives_same_dates(spark, golden):
    raw, _, _ = golden
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dates = sorted({str(r["event_dt"]) for r in enrich_traces(raw).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dates == ["2013-02-28", "2013-03-01"]


def test_rate_tie_rounds_up(spark):
    daily = spark.createDataFrame([("x", dt.date(2024, 1, 1), 201, 200), ("y", dt.date(2024, 1, 1), 5, 0)], "learning_language string, event_dt date, practices_completed bigint, active_users bigint")
    got = {r[0]: r[2] for r in R.daily_practices_per_user(daily).collect()}
    assert got == {"x": 1.01, "y": None}
