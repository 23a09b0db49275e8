"""Data-quality checks on the base table and the raw traces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.functions import eastern_time_label
from wordlake.schemas import RAW_TRACE_NAMES

ROWS_PER_TASK = 250_000

# Names of the tables the dashboard and the marts need in storage.
REQUIRED_TABLES = [
    "practice_traces_base",
    "stg_traces",
    "daily_language_activity",
    "user_learning_language",
    "user_summary",
]


def check_not_null(base: DataFrame, columns: tuple[str, ...] = ("unique_row_id", "user_id")) -> DataFrame:
    """Rows where each column is NULL (repeats counted); passes at zero.  One scan."""
    counts = base.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])).alias("s")
    )
    return stacked.select("s.column_name", "s.failures", (F.col("s.failures") == 0).alias("passed"))


def check_unique(base: DataFrame, column: str = "unique_row_id") -> DataFrame:
    """Distinct non-NULL values occurring on two or more rows; passes at zero."""
    dup_keys = base.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return dup_keys.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


def quality_gate(base: DataFrame) -> DataFrame:
    """The three base-table checks as ``(check_name, column_name, failures)`` rows."""
    nn = check_not_null(base).select(F.lit("not_null").alias("check_name"), "column_name", "failures")
    un = check_unique(base).select(F.lit("unique").alias("check_name"), "column_name", "failures")
    return nn.unionByName(un)


class QualityGateError(RuntimeError):
    """Raised when any quality check has failures; lists the failing checks."""


def enforce_quality_gate(results: DataFrame) -> list[tuple[str, str, int]]:
    """Collect the (three-row) gate result and raise when any check failed."""
    rows = [(r["check_name"], r["column_name"], int(r["failures"])) for r in results.collect()]
    failing = [r for r in rows if r[2] > 0]
    if failing:
        desc = ", ".join(f"{c}({col})={n}" for c, col, n in failing)
        raise QualityGateError(f"quality gate failed: {desc}")
    return rows


def trace_consistency_checks(raw: DataFrame) -> DataFrame:
    """Rows checked and rows failing for each logical rule of the counters."""
    c = F.col

    def nn(*cols):
        return reduce(lambda a, b: a & b, [c(x).isNotNull() for x in cols])

    rules = [
        ("history_correct_exceeds_seen", nn("history_correct", "history_seen"), c("history_correct") > c("history_seen")),
        ("negative_history", nn("history_seen", "history_correct"), (c("history_seen") < 0) | (c("history_correct") < 0)),
        ("session_correct_exceeds_seen", nn("session_correct", "session_seen"), c("session_correct") > c("session_seen")),
        ("nonpositive_session_seen", nn("session_seen"), c("session_seen") <= 0),
        (
            "p_recall_mismatch",
            nn("session_seen", "p_recall", "session_correct"),
            (c("session_seen") > 0)
            & (
                F.isnan("p_recall")
                | (F.abs(c("p_recall") - c("session_correct").cast("double") / c("session_seen")) > F.lit(1e-9))
            ),
        ),
        ("missing_timestamp", F.lit(True), c("timestamp").isNull()),
    ]
    aggs = []
    for name, checked, broken in rules:
        aggs.append(F.count_if(checked).alias(f"{name}__checked"))
        aggs.append(F.count_if(checked & broken).alias(f"{name}__failures"))
    counts = raw.agg(*aggs)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.col(f"{name}__checked").alias("checked"),
                        F.col(f"{name}__failures").alias("failures"),
                    )
                    for name, _, _ in rules
                ]
            )
        ).alias("s")
    )
    return stacked.select("s.rule", "s.checked", "s.failures")


def duplicate_trace_groups(raw: DataFrame) -> DataFrame:
    """Each distinct raw row occurring more than once, with its number of copies.

    Most rows are distinct, so a task has to hold nearly all it is given.  They are dealt over as many tasks as their
    number asks for.
    """
    return (
        raw.repartition(1 + raw.count() // ROWS_PER_TASK, *RAW_TRACE_NAMES)
        .groupBy(*RAW_TRACE_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dominant_users(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all rows (skew report)."""
    total = raw.select(F.count(F.lit(1))).scalar()
    return (
        raw.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("learning_language").alias("languages"))
        .select("user_id", "rows", (F.col("rows") / total).cast("double").alias("share"), "languages")
        .where(F.col("share") >= F.lit(float(min_share)))
    )


def table_freshness(spark: SparkSession, listing: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Presence, object count, bytes and last change of each required table, with a New York caption."""
    names = spark.createDataFrame([(n,) for n in (required or REQUIRED_TABLES)], "table_name string")
    objs = (
        listing.where((F.col("bucket") == "warehouse") & F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("updated_ts").alias("last_modified"),
        )
    )
    return names.join(objs, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("objects"), F.lit(0)).__gt__(0).alias("present"),
        F.coalesce(F.col("objects"), F.lit(0)).cast("long").alias("objects"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        "last_modified",
        eastern_time_label("last_modified").alias("caption"),
    )
