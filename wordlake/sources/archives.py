"""Trace CSV files that arrive as gzip archives in a binary column."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv as pa_csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.schemas import RAW_TRACE_NAMES, RAW_TRACE_SCHEMA

# Bytes of text held at a time while an archive is read; a single record must fit.
BLOCK_BYTES = 32 << 20
ARROW_TYPES = {T.DoubleType(): pa.float64(), T.LongType(): pa.int64(), T.StringType(): pa.string()}
UNPACKED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ["file_id", "filename", "problem"]] + RAW_TRACE_SCHEMA.fields
)


def read_archive(content: bytes) -> Iterator[pa.RecordBatch]:
    """The typed records of one gzip-compressed CSV text, a block at a time.

    Fields bind by position after the header line.  Quoted fields keep commas,
    doubled quotes, line breaks and edge spaces; an empty field is NULL.  Raises
    at a damaged stream, a record without 12 fields or a value of the wrong type.
    """
    types = {f.name: ARROW_TYPES[f.dataType] for f in RAW_TRACE_SCHEMA.fields}
    with pa.CompressedInputStream(pa.BufferReader(content), "gzip") as text:
        yield from pa_csv.open_csv(
            text,
            pa_csv.ReadOptions(column_names=RAW_TRACE_NAMES, skip_rows=1, block_size=BLOCK_BYTES, use_threads=False),
            pa_csv.ParseOptions(newlines_in_values=True),
            pa_csv.ConvertOptions(column_types=types, null_values=[""], strings_can_be_null=True),
        )


def _fault(content: bytes | None) -> str | None:
    """Why an archive can't be read to its end, or None."""
    if content is None:
        return "no content"
    try:
        for _ in read_archive(content):
            pass
    except (OSError, pa.ArrowInvalid) as error:
        return str(error)
    return None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_id", pa.string()), ("filename", pa.string()), ("problem", pa.string())])
    schema = pa.schema(list(schema) + [(f.name, ARROW_TYPES[f.dataType]) for f in RAW_TRACE_SCHEMA.fields])
    for batch in batches:
        for file_id, filename, content in zip(*(batch.column(i) for i in range(3)), strict=True):
            content = content.as_py()
            fault = _fault(content)
            if fault is not None:
                head, rows = [file_id.as_py(), filename.as_py(), fault], [pa.nulls(1, t) for t in schema.types[3:]]
                yield pa.record_batch([pa.array([v], pa.string()) for v in head] + rows, schema=schema)
                continue
            for records in read_archive(content):
                head = [pa.repeat(pa.scalar(v.as_py(), pa.string()), len(records)) for v in (file_id, filename)]
                yield pa.record_batch([*head, pa.nulls(len(records), pa.string()), *records.columns], schema=schema)


def unpack_archives(files: DataFrame) -> DataFrame:
    """Records of gzip CSV files (``file_id, filename, content``), read inside the tasks.

    A file that is missing or can't be read to its end gives one row with its
    ``problem`` and no record.  Each file is read twice, first to its end and then
    for its records, so no task holds more than one block of unpacked text.
    """
    return files.select("file_id", "filename", "content").mapInArrow(_unpack, UNPACKED_SCHEMA)


def named_archives(named: DataFrame, published: DataFrame) -> DataFrame:
    """Each file that the manifests name, once, with its content if it was fetched."""
    files = named.groupBy("file_id").agg(F.min("filename").alias("filename"))
    return files.join(published.select("file_id", "content"), "file_id", "left")
