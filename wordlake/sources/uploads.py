"""Delivered trace CSV records: split, judge and type them with column expressions.

``trace_uploads`` holds one row per CSV record of each delivered file, so a
record is parsed on its own: fields are cut by a CSV-aware regular expression
(quoted fields may hold commas, doubled quotes and line breaks), unquoted and
typed by position against the fixed 12-column schema.  Everything runs in the
JVM; no Python touches the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordlake.functions import epoch_to_date, epoch_to_timestamp, row_uuid
from wordlake.schemas import RAW_TRACE_COLUMNS, RAW_TRACE_NAMES

# One CSV field: a quoted field with doubled inner quotes, or an unquoted run.
# Possessive, so a long field takes no stack.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
# Applied to "," + record so every field, the first included, follows a comma
# (no zero-length match can swallow a leading empty field).
_FIELDS_RE = r",(" + _FIELD + ")"
_RECORD_RE = r"^(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+$"
_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_SPECIAL_DOUBLE_RE = r"^[+-]?(?:NaN|Infinity)$"
N_FIELDS = len(RAW_TRACE_COLUMNS)


def delivery_filename(file_name) -> Column:
    """Last path segment of a delivered file's path."""
    return F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name, r"[^/]*$", 0)


def split_records(uploads: DataFrame) -> DataFrame:
    """Data records (header record 1 and blank records dropped) with their parsed fields.

    Adds ``_fields`` (array of raw field texts) and ``_well_formed`` (the whole
    record is a sequence of valid CSV fields).
    """
    data = uploads.where((F.col("record_no") != 1) & (F.trim(F.col("record")) != ""))
    return data.withColumns(
        {
            "_fields": F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(_FIELDS_RE), 1),
            "_well_formed": F.col("record").rlike(_RECORD_RE),
        }
    )


def _typed_fields(fields: Column) -> tuple[list[Column], Column]:
    """Typed values of the 12 unquoted fields and a flag that every non-empty field is valid."""
    values, checks = [], []
    for i, (name, dtype) in enumerate(RAW_TRACE_COLUMNS):
        text = F.try_element_at(fields, F.lit(i + 1))
        t = F.trim(text)
        if isinstance(dtype, T.LongType):
            typed = F.when(t.rlike(_INT_RE), t.try_cast("bigint"))
            ok = text.isNull() | typed.isNotNull()
        elif isinstance(dtype, T.DoubleType):
            typed = F.when(t.rlike(_DEC_RE) | t.rlike(_SPECIAL_DOUBLE_RE), t.try_cast("double"))
            ok = text.isNull() | typed.isNotNull()
        else:
            typed = text
            ok = F.lit(True)
        values.append(typed.alias(name))
        checks.append(ok)
    return values, reduce(lambda a, b: a & b, checks)


def _unquote_value(field: Column) -> Column:
    quoted = field.startswith('"') & (F.length(field) >= 2) & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(F.trim(value) == "", F.lit(None).cast("string")).otherwise(value)


def judge_records(uploads: DataFrame) -> DataFrame:
    """Every data record with its 12 typed values and ``reason``.

    ``reason`` is NULL for a valid record, ``'field_count'`` when the record does
    not split into exactly 12 fields, else ``'bad_value'`` when a non-empty field
    is not a valid value of its column type (a repeated header is one).
    """
    split = split_records(uploads)
    # Generated rows are computed once; a plain column would be repeated in every value, check and filter below.
    texts = F.struct(F.transform("_fields", _unquote_value).alias("_texts"), F.col("_well_formed").alias("_formed"))
    parsed = split.select("file_name", "upload_ts", "record_no", "record", F.inline(F.array(texts)))
    values, all_ok = _typed_fields(F.col("_texts"))
    n = F.size("_texts")
    reason = (
        F.when(~F.col("_formed") | (n != N_FIELDS), F.lit("field_count"))
        .when(~all_ok, F.lit("bad_value"))
    )
    return parsed.select("file_name", "upload_ts", "record_no", "record", *values, reason.alias("reason"))


def valid_records(judged: DataFrame) -> DataFrame:
    """Valid records as ``file_name, upload_ts, record_no`` plus the 12 typed columns."""
    return judged.where(F.col("reason").isNull()).select("file_name", "upload_ts", "record_no", *RAW_TRACE_NAMES)


def quarantined_records(judged: DataFrame) -> DataFrame:
    """Malformed records with their reason."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "upload_ts", "record_no", "record", "reason")


def to_base_rows(valid: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid upload records as base-table rows (file name = last path segment),
    followed by any ``extra`` columns to carry along."""
    return valid.select(
        row_uuid().alias("unique_row_id"),
        delivery_filename("file_name").alias("filename"),
        *RAW_TRACE_NAMES,
        epoch_to_timestamp("timestamp").alias("event_ts"),
        epoch_to_date("timestamp").alias("event_dt"),
        *(extra or []),
    )


def record_errors(judged: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per delivery: data records, valid records, and malformed ones by reason."""
    per = judged.groupBy("file_name", "upload_ts").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        F.count_if(F.col("reason") == "field_count").alias("field_count_errors"),
        F.count_if(F.col("reason") == "bad_value").alias("value_errors"),
    )
    deliveries = uploads.select("file_name", "upload_ts").distinct()
    out = deliveries.join(per, ["file_name", "upload_ts"], "left")
    return out.select(
        "file_name",
        "upload_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["data_records", "valid_records", "field_count_errors", "value_errors"]],
    )


def coerce_history_seen(uploads: DataFrame) -> DataFrame:
    """Lenient reading of the 9th field: parsed flag and the value, or 0.0 when unreadable."""
    parsed = split_records(uploads)
    raw = F.try_element_at(F.col("_fields"), F.lit(9))
    text = F.trim(_unquote_value(raw))
    ok = F.coalesce(text.rlike(_DEC_RE), F.lit(False))
    val = F.when(ok, text.try_cast("double"))
    ok = ok & val.isNotNull() & ~F.isnan(val) & (F.abs(val) != F.lit(float("inf")))
    return parsed.select(
        "file_name",
        "upload_ts",
        "record_no",
        ok.alias("parsed"),
        F.when(ok, val).otherwise(F.lit(0.0)).alias("history_seen_filled"),
    )


def late_records(valid: DataFrame, uploads: DataFrame, lateness_seconds: int = 48 * 3600) -> DataFrame:
    """Per delivery: valid and timed records, those older than the delivery minus ``lateness``."""
    ts = epoch_to_timestamp("timestamp")
    limit = F.col("upload_ts") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    per = valid.groupBy("file_name", "upload_ts").agg(
        F.count(F.lit(1)).alias("valid_records"),
        F.count_if(F.col("timestamp").isNotNull()).alias("timed_records"),
        F.count_if(ts < limit).alias("late_records"),
        F.min(ts).alias("oldest_event_ts"),
    )
    deliveries = uploads.select("file_name", "upload_ts").distinct()
    out = deliveries.join(per, ["file_name", "upload_ts"], "left")
    return out.select(
        "file_name",
        "upload_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["valid_records", "timed_records", "late_records"]],
        "oldest_event_ts",
    )


def latest_deliveries(valid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Valid records of each file's latest delivery (largest upload_ts per file_name)."""
    latest = uploads.groupBy("file_name").agg(F.max("upload_ts").alias("upload_ts"))
    return valid.join(latest, ["file_name", "upload_ts"], "left_semi")
