"""Schemas of the trace tables, the lookup and the marts."""

from pyspark.sql import types as T

# The 12 raw trace columns in file order (binding is by position).
RAW_TRACE_COLUMNS = [
    ("p_recall", T.DoubleType()),
    ("timestamp", T.LongType()),
    ("delta", T.LongType()),
    ("user_id", T.StringType()),
    ("learning_language", T.StringType()),
    ("ui_language", T.StringType()),
    ("lexeme_id", T.StringType()),
    ("lexeme_string", T.StringType()),
    ("history_seen", T.LongType()),
    ("history_correct", T.LongType()),
    ("session_seen", T.LongType()),
    ("session_correct", T.LongType()),
]
RAW_TRACE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRACE_COLUMNS])
RAW_TRACE_NAMES = [n for n, _ in RAW_TRACE_COLUMNS]

# Base table: row id and source file first, event instant and UTC date last.
BASE_TRACE_SCHEMA = T.StructType(
    [T.StructField("unique_row_id", T.StringType(), True), T.StructField("filename", T.StringType(), True)]
    + list(RAW_TRACE_SCHEMA.fields)
    + [T.StructField("event_ts", T.TimestampType(), True), T.StructField("event_dt", T.DateType(), True)]
)
BASE_TRACE_NAMES = [f.name for f in BASE_TRACE_SCHEMA.fields]

LANGUAGE_CODES_SCHEMA = T.StructType(
    [T.StructField("language_cd", T.StringType(), True), T.StructField("language_desc", T.StringType(), True)]
)

# Column order of the three marts.
DAILY_ACTIVITY_COLUMNS = [
    "event_dt", "learning_language", "practices_completed", "active_users", "unique_lexeme_practiced",
]
USER_LANGUAGE_COLUMNS = [
    "user_id", "learning_language", "user_history_correct", "user_history_seen", "overall_accuracy",
    "first_activity_ts", "last_activity_ts", "total_practices",
]
USER_SUMMARY_COLUMNS = [
    "user_id", "first_activity_ts", "last_activity_ts", "total_practices", "cnt_learning_languages",
    "overall_accuracy",
]
