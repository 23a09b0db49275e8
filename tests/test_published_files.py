"""Gzip archives named by the dataset manifests."""

import gzip
import json
from collections import Counter

from tests.helpers import norm
from wordlake.plans.loads import BASE_TABLE
from wordlake.plans.published import UNREADABLE_TABLE, ingest_published_files, load_archives
from wordlake.schemas import RAW_TRACE_NAMES
from wordlake.sources.tables import read_table

HEADER = ",".join(RAW_TRACE_NAMES) + "\n"
ROW = "0.5,1709510400,7,u:a,es,en,abc,{},3,2,1,1\n"


def archive(*tags):
    return gzip.compress((HEADER + "".join(ROW.format(t) for t in tags)).encode())


def test_each_named_file_loads_once_and_faults_are_reported(spark, tmp_path):
    # Made-up files: two good ones, one cut short, one with a bad number, one without content, one never fetched.
    contents = {
        "1": archive('"a, ""b""\nc"', '" edge "', "", "", "é"),
        "2": archive("x") + gzip.compress(ROW.format("y").encode()),
        "3": archive("lost")[:-9],
        "4": gzip.compress((HEADER + ROW.format("t").replace("1709510400", "noon")).encode()),
        "5": None,
        "7": archive("unnamed"),
        "8": gzip.compress(HEADER.encode()),
        "9": b"notes",
    }
    names = {str(i): f"f{i}.csv.gz" for i in range(1, 9) if i != 7} | {"9": "notes.txt"}
    files = [{"dataFile": {"id": int(i), "filename": n}} for i, n in names.items()]
    body = json.dumps({"data": {"latestVersion": {"files": files}}})
    manifests = spark.createDataFrame([(1, "doi", body), (2, "doi", body), (3, "doi", body[:50])], "manifest_id long, dataset_doi string, body string")
    published = spark.createDataFrame([(k, v if v is None else bytearray(v)) for k, v in contents.items()], "file_id string, content binary")
    for _ in range(2):
        rows = load_archives(spark, manifests, published, str(tmp_path)).collect()
        assert Counter((r["file_id"], r["filename"], r["lexeme_string"]) for r in rows) == Counter(
            {("1", "f1.csv", 'a, "b"\nc'): 1, ("1", "f1.csv", " edge "): 1, ("1", "f1.csv", None): 2, ("1", "f1.csv", "é"): 1,
             ("2", "f2.csv", "x"): 1, ("2", "f2.csv", "y"): 1}
        )
        assert {str(r["event_dt"]) for r in rows} == {"2024-03-04"}
        problems = {r["file_id"]: r["problem"] for r in read_table(spark, str(tmp_path), UNREADABLE_TABLE).collect()}
        assert set(problems) == {"3", "4", "5", "6"} and all(problems.values())


def test_records_equal_those_unzipped_by_hand(spark, tiny, tmp_path):
    import csv
    import io

    got = ingest_published_files(spark, tiny, str(tmp_path)).select("file_id", *RAW_TRACE_NAMES).collect()
    ids = {r["file_id"] for r in got}
    want = Counter()
    for row in spark.read.parquet(f"{tiny}/published_files.parquet").collect():
        if row["file_id"] not in ids:
            continue
        for record in list(csv.reader(io.StringIO(gzip.decompress(row["content"]).decode(), newline="")))[1:]:
            typed = [None if v == "" else float(v) if i == 0 else int(v) if i in (1, 2, 8, 9, 10, 11) else v for i, v in enumerate(record)]
            want[(norm(row["file_id"]), *[norm(v) for v in typed])] += 1
    assert Counter(tuple(norm(v) for v in r) for r in got) == want and want
    assert read_table(spark, str(tmp_path), BASE_TABLE).count() == len(got)
