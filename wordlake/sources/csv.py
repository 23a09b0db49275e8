"""Trace CSV files: read with the fixed schema, write with the same quoting rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordlake.schemas import RAW_TRACE_SCHEMA

# Read options: one header line skipped, columns bound by position to the fixed
# schema, quoted fields may hold doubled quotes and line breaks, any bad row
# fails the read.  The compression codec follows the file extension (.gz).
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "true",
}

# A file with quoted line breaks is read by one task, so files stay small however large the input's are.
FILE_ROWS = 250_000

# Spark's CSV writer cannot quote a field for its edge spaces alone, so fields are quoted by an expression.
NEEDS_QUOTES = r'^\s|\s$|[,"\r\n]'


def read_trace_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Trace CSV (plain or gzip) as the 12 typed columns, names from the schema."""
    opts = dict(READ_OPTIONS, multiLine=str(multi_line).lower())
    return spark.read.schema(RAW_TRACE_SCHEMA).options(**opts).csv(path)


def csv_field(value: Column) -> Column:
    """A text as one CSV field: quoted if it holds a comma, quote, line break or edge space; NULL is an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike(NEEDS_QUOTES), quoted).otherwise(value), F.lit(""))


def write_trace_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """The columns as CSV text, values untrimmed, each file starting with the header line."""
    line = F.concat_ws(",", *[csv_field(F.col(name).cast("string")) for name in df.columns])
    # The id counts from zero in the lower 33 bits within each task, and each task starts a new file after so many rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % FILE_ROWS == 0
    header = F.when(first, F.lit(",".join(df.columns) + "\n")).otherwise(F.lit(""))
    writer = df.select(F.concat(header, line).alias("value")).write.mode(mode).option("maxRecordsPerFile", FILE_ROWS)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
