"""Comparing two builds of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_differences(stored: DataFrame, rebuilt: DataFrame, key: list[str]) -> DataFrame:
    """Per key, how many rows are ``missing`` from or ``extra`` in the stored table, and how many ``changed``.

    A full outer comparison in which NULL equals NULL and NaN equals NaN.  A
    repeated key counts its surplus rows as missing or extra.  ``stored`` and
    ``rebuilt`` are the numbers of rows on each side.
    """
    both = stored.select("*", F.lit(1).alias("_stored"), F.lit(0).alias("_rebuilt")).unionByName(
        rebuilt.select(*stored.columns, F.lit(0).alias("_stored"), F.lit(1).alias("_rebuilt"))
    )
    # Dealt by key once, so that both groupings below need no further exchange.
    rows = both.repartition(*key).groupBy(*stored.columns).agg(F.sum("_stored").alias("_stored"), F.sum("_rebuilt").alias("_rebuilt"))
    s, r = F.sum("_stored"), F.sum("_rebuilt")
    equal = F.sum(F.least("_stored", "_rebuilt"))
    return rows.groupBy(*key).agg(
        s.alias("stored"),
        r.alias("rebuilt"),
        F.greatest(r - s, F.lit(0)).alias("missing"),
        F.greatest(s - r, F.lit(0)).alias("extra"),
        (F.least(s, r) - equal).alias("changed"),
    )
