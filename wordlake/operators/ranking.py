"""Exact ranks and quantiles per group without sending a group to one task.

A group (a language, say) can hold a large share of all rows, so neither
``percentile`` (one value map per group) nor a window partitioned by the group
alone is safe at scale.  Instead:

1. collapse equal values to ``(group, value, cnt)`` (partial aggregation);
2. cut each group's value range into order-preserving buckets and prefix-sum
   the counts inside each ``(group, bucket)``;
3. prefix-sum the bucket totals (a window over at most ``#buckets`` rows per group);

which gives, for every distinct value, the number of rows strictly below it.
Quantiles are then conditional aggregates over these ranked values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordlake.operators.joins import ns_join

# Values are clamped to +-VALUE_CLAMP before bucketing (order is kept; clamped
# values merely share an edge bucket) and cut into BUCKETS_PER_UNIT per unit.
BUCKETS_PER_UNIT = 4096
VALUE_CLAMP = 1.0e6


def _bucket(value: Column) -> Column:
    clamped = F.least(F.greatest(value, F.lit(-VALUE_CLAMP)), F.lit(VALUE_CLAMP))
    return F.floor(clamped * F.lit(float(BUCKETS_PER_UNIT)))


def _before(column: str, window) -> Column:
    """Sum of ``column`` over the rows before the current one."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def ranked_values(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Distinct ``(group, value)`` with ``cnt`` rows and ``below`` rows strictly smaller.

    ``n`` and ``mean`` are those of the group's rows.  NULL values are ignored; a
    NULL group key is a group of its own.
    """
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    in_bucket = Window.partitionBy(*group_cols, "_bucket")
    local = counted.withColumn("_bucket", _bucket(F.col(value_col))).withColumns(
        {
            "_below": _before("cnt", in_bucket.orderBy(value_col)),
            "_rows": F.sum("cnt").over(in_bucket),
            "_sum": F.sum(F.col("cnt") * F.col(value_col)).over(in_bucket),
        }
    )
    group = Window.partitionBy(*group_cols)
    n = F.sum("_rows").over(group)
    buckets = local.where("_below = 0").select(
        *group_cols, "_bucket", _before("_rows", group.orderBy("_bucket")).alias("_before"),
        n.alias("n"), (F.sum("_sum").over(group) / n).alias("mean"),
    )
    joined = ns_join(local.drop("_rows", "_sum"), buckets, group_cols + ["_bucket"])
    return joined.select(*group_cols, value_col, "cnt", (F.col("_before") + F.col("_below")).alias("below"), "n", "mean")


def quantile(value_col: str, p: float) -> Column:
    """Aggregate over one group's ranked values: its type-7 quantile (linear interpolation at rank ``(n-1)p``)."""
    rank = (F.col("n") - 1) * F.lit(float(p))
    low = F.floor(rank)

    def at(wanted: Column) -> Column:
        holds = (wanted >= F.col("below")) & (wanted < F.col("below") + F.col("cnt"))
        return F.max(F.when(holds, F.col(value_col)))

    lower = at(low)
    return lower + F.max(rank - low) * (at(F.least(low + 1, F.col("n") - 1)) - lower)


def deviation(value_col: str) -> Column:
    """Aggregate over one group's ranked values: their sample standard deviation, NULL for a single row."""
    squares = F.sum(F.col("cnt") * F.pow(F.col(value_col) - F.col("mean"), F.lit(2.0)))
    return F.sqrt(squares / F.nullif(F.max("n") - 1, F.lit(0)))


def percent_rank_values(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Distinct ``(group, value, percentile)``: ``below / (n - 1)``, or 0.0 when n is 1."""
    rv = ranked_values(df, group_cols, value_col)
    return rv.select(
        *group_cols,
        value_col,
        F.when(F.col("n") > 1, F.col("below") / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("percentile"),
    )
