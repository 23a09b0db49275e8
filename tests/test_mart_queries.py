"""SQL over the stored marts, audits of the incremental ones, and how tables and CSV files are stored."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import duck, same_rows
from wordlake.operators.ranking import deviation, quantile, ranked_values
from wordlake.plans import audits, loads
from wordlake.plans.adhoc import mart_sql, query_marts
from wordlake.plans.oracle_sql import LANGUAGE_AUDIENCE_SQL
from wordlake.schemas import BASE_TRACE_SCHEMA
from wordlake.sinks.tables import ensure_table, write_table
from wordlake.sources.csv import read_trace_csv, write_trace_csv
from wordlake.sources.tables import read_table


def test_default_query_over_stored_marts(spark, tiny):
    same_rows(mart_sql(spark, tiny), duck(tiny), LANGUAGE_AUDIENCE_SQL)


def test_any_query_reads_the_latest_builds_only(spark, tmp_path):
    wh = str(tmp_path)
    for n in (1, 2):
        for mart in loads.MART_TABLES:
            write_table(spark.range(n).withColumn("mart", F.lit(mart)), wh, mart)
    spark.range(7).createOrReplaceTempView("user_summary")
    query = "WITH t AS (SELECT * FROM user_summary) SELECT count(*) AS n, max(t.mart) AS m FROM t, user_learning_language -- all pairs"
    assert [tuple(r) for r in query_marts(spark, query, wh).collect()] == [(4, "user_summary")]
    assert spark.table("user_summary").count() == 7
    assert [r[0] for r in query_marts(spark, "SELECT id FROM user_summary ORDER BY id DESC;", wh).collect()] == [1, 0]
    spark.catalog.dropTempView("user_summary")
    with pytest.raises(AnalysisException):
        query_marts(spark, "SELECT * FROM no_such_mart", wh)
    with pytest.raises(Exception, match="PARSE"):
        query_marts(spark, "DROP VIEW user_summary", wh)


def test_audit_finds_one_altered_missing_or_added_row(spark, tmp_path):
    daily = spark.sql("SELECT DATE '2024-03-04' AS event_dt, l AS learning_language, 5L AS practices_completed FROM VALUES ('Spanish'), (NULL) AS t(l)")
    pairs = spark.sql("SELECT u AS user_id, 'Spanish' AS learning_language, double('NaN') AS overall_accuracy FROM VALUES ('a'), ('b'), (NULL) AS t(u)")
    built = dict(zip(audits.MART_KEYS, [daily, pairs]))

    def audit(name, stored):
        found = {r["mart_name"]: tuple(r)[1:] for r in audits.audit_marts(built | {name: stored}, built, str(tmp_path)).collect()}
        return found[name], read_table(spark, str(tmp_path), audits.DIFFERENCES_TABLE).collect()

    assert audit("daily_language_activity", daily) == ((2, 2, 0, 0, 0), [])
    altered = daily.withColumn("practices_completed", F.when(F.col("learning_language").isNull(), 6).otherwise(F.col("practices_completed")))
    counts, listed = audit("daily_language_activity", altered)
    assert counts == (2, 2, 0, 0, 1) and [(r["kind"], r["learning_language"]) for r in listed] == [("changed", None)]
    counts, listed = audit("user_learning_language", pairs.where("user_id = 'a' OR user_id IS NULL"))
    assert counts == (2, 3, 1, 0, 0) and [(r["kind"], r["user_id"]) for r in listed] == [("missing", "b")]
    assert audit("user_learning_language", pairs.unionAll(pairs.where("user_id = 'a'")))[0] == (4, 3, 0, 1, 0)
    assert audit("user_learning_language", pairs.limit(0))[0] == (0, 3, 3, 0, 0)


def test_new_table_reads_as_no_rows_with_all_columns(spark, tmp_path):
    ensure_table(spark, str(tmp_path), "base", BASE_TRACE_SCHEMA, partition_by=["event_dt"])
    table = read_table(spark, str(tmp_path), "base")
    assert table.count() == 0 and table.dtypes == [(f.name, f.dataType.simpleString()) for f in BASE_TRACE_SCHEMA.fields]


def test_csv_quotes_edge_spaces_and_leaves_null_empty(spark, tmp_path):
    raw = spark.createDataFrame([("fr ", None, 'a "b",\nc', "", 0.5, 3, "plain")], "a string, b string, c string, d string, e double, f long, g string")
    write_trace_csv(raw, str(tmp_path / "csv"))
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("part-*"))
    assert text == 'a,b,c,d,e,f,g\n"fr ",,"a ""b"",\nc",,0.5,3,plain\n'


def test_every_csv_file_starts_with_the_header(spark, tiny, tmp_path):
    raw = spark.read.parquet(f"{tiny}/practice_traces.parquet").repartition(3)
    write_trace_csv(raw, str(tmp_path / "csv"))
    heads = [p.read_text().split("\n", 1)[0] for p in (tmp_path / "csv").glob("part-*")]
    assert heads == [",".join(raw.columns)] * 3
    assert read_trace_csv(spark, str(tmp_path / "csv")).count() == raw.count()


def test_quantiles_equal_sorted_values(spark):
    import statistics

    groups = {"a": [0.1, 0.1, 0.4, 2.5, -3.0, 0.1, 7.25], None: [1.0], "b": [0.2, 0.9]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    stats = ranked_values(rows, ["g"], "v").groupBy("g").agg(quantile("v", 0.25).alias("q"), quantile("v", 1.0).alias("top"), deviation("v").alias("sd"))
    for r in stats.collect():
        values = groups[r["g"]]
        if len(values) > 1:
            assert r["q"] == pytest.approx(statistics.quantiles(values, n=4, method="inclusive")[0])
            assert r["sd"] == pytest.approx(statistics.stdev(values))
        else:
            assert (r["q"], r["sd"]) == (values[0], None)
        assert r["top"] == max(values)
