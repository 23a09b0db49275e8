"""Where a job writes when the caller names no warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from wordlake.session import checkpoint_root


def resolve_warehouse(spark: SparkSession, warehouse: str | None, job: str) -> str:
    """``warehouse`` if given, else a fresh folder for this run under the session's
    shared checkpoint folder (``spark.checkpoint.dir``)."""
    if warehouse:
        return warehouse.rstrip("/")
    return f"{checkpoint_root(spark)}/wordlake-runs/{job}-{uuid.uuid4().hex[:12]}"
