"""Landing the raw traces as CSV, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordlake.schemas import RAW_TRACE_NAMES
from wordlake.sources import fs
from wordlake.sources.csv import read_trace_csv, write_trace_csv


class IncompleteLandingError(RuntimeError):
    """The landing folder holds files but no completion mark."""


def land_raw_once(spark: SparkSession, raw: DataFrame, path: str) -> tuple[bool, int]:
    """Write ``raw`` as CSV to ``path`` unless a completed copy is already there.

    A copy is complete when Spark's job commit left ``_SUCCESS`` in the folder.
    An absent or empty folder is written to; a non-empty folder without the mark
    is an error (a half-written copy must be looked at, not overwritten).
    Returns ``(written, rows in the landed set)``.
    """
    if fs.exists(spark, f"{path}/_SUCCESS"):
        return False, read_trace_csv(spark, path).count()
    if fs.list_names(spark, path):
        raise IncompleteLandingError(f"{path} holds files but no completed copy")
    out = raw.select(*RAW_TRACE_NAMES)
    # 'append' writes into an existing empty folder as well as a new one.
    write_trace_csv(out, path, mode="append")
    return True, read_trace_csv(spark, path).count()
