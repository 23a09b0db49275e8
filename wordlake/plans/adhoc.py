"""SQL text over the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.plans.loads import MART_TABLES, MissingMartError, build_marts
from wordlake.plans.runs import resolve_warehouse
from wordlake.sources.tables import latest_snapshot, read_snapshot

# Learners per language, those who study no other language, and the language's practices.
LANGUAGE_AUDIENCE_QUERY = """
SELECT l.learning_language, l.learners, l.single_language_learners, p.practices
FROM (
  SELECT u.learning_language, count(u.user_id) AS learners,
         count(CASE WHEN s.cnt_learning_languages = 1 THEN u.user_id END) AS single_language_learners
  FROM user_learning_language u LEFT JOIN user_summary s ON u.user_id = s.user_id
  WHERE u.learning_language IS NOT NULL
  GROUP BY u.learning_language
) l LEFT JOIN (
  SELECT learning_language, CAST(sum(practices_completed) AS BIGINT) AS practices
  FROM daily_language_activity GROUP BY learning_language
) p ON l.learning_language = p.learning_language
"""


def query_marts(spark: SparkSession, query: str, warehouse: str) -> DataFrame:
    """Run any SQL query over the marts of a warehouse and return its rows.

    Each mart's name stands for its latest complete build.  The names are known
    only to this query: they neither hide nor leave views in the caller's session.
    Anything but a query, and an unknown table name, raises Spark's AnalysisException.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and own.conf.isModifiable(name):
            own.conf.set(name, value)
    for mart in MART_TABLES:
        snapshot = latest_snapshot(spark, f"{warehouse}/{mart}")
        if snapshot is None:
            raise MissingMartError(f"required mart missing: {mart}")
        read_snapshot(own, snapshot).createTempView(mart)
    # As a subquery, so that the text can only read.
    return own.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")


def mart_sql(
    spark: SparkSession, tables_dir: str, query: str = LANGUAGE_AUDIENCE_QUERY, warehouse: str | None = None
) -> DataFrame:
    """Run a query over the stored marts.  A given warehouse must hold them; without one they are built first."""
    wh = resolve_warehouse(spark, warehouse, "mart_sql")
    if warehouse is None:
        build_marts(spark, tables_dir, wh)
    return query_marts(spark, query, wh)
