"""Scalar column expressions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation; none of them is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def row_uuid() -> Column:
    """A fresh random UUID text per row (36 characters, new on every evaluation)."""
    return F.expr("uuid()")


def epoch_to_timestamp(secs) -> Column:
    """Unix seconds to an instant (``timestamp``)."""
    return F.timestamp_seconds(_c(secs))


def epoch_to_date(secs) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(secs) / F.lit(SECONDS_PER_DAY)).cast("int"))


def float_divide(num, den) -> Column:
    """``num / den`` as a double."""
    return _c(num).cast("double") / _c(den).cast("double")


def guarded_ratio(num, den) -> Column:
    """``num / den`` as a double when ``den > 0``; NULL when it is 0, negative or NULL."""
    den = _c(den)
    return F.when(den > 0, float_divide(num, den))


def null_if_zero(x) -> Column:
    return F.nullif(_c(x), F.lit(0))


def round_rate(x) -> Column:
    """Round to two places, halves away from zero."""
    return F.round(_c(x), 2)


def part_of_day(ts) -> Column:
    """'night' 0-5, 'morning' 6-11, 'afternoon' 12-17, 'evening' 18-23 by UTC hour.

    The hour is taken from the Unix seconds so the session time zone plays no part.
    """
    secs = F.unix_seconds(_c(ts))
    hour = F.pmod(F.floor(secs / F.lit(3600)), F.lit(24))
    return (
        F.when(hour < 6, "night")
        .when(hour < 12, "morning")
        .when(hour < 18, "afternoon")
        .when(hour.isNotNull(), "evening")
    )


def delta_bucket(delta) -> Column:
    """Bucket of seconds since the word was last practised."""
    d = _c(delta)
    return (
        F.when(d < 3600, "lt_1h")
        .when(d < 86400, "1h_1d")
        .when(d < 604800, "1d_7d")
        .when(d < 2592000, "7d_30d")
        .when(d.isNotNull(), "ge_30d")
    )


def eastern_time_label(ts) -> Column:
    """An instant as New York wall time, e.g. '2024-03-20 01:02 PM EDT'.

    The text is put together from the date and the seconds of the New York day, so it is
    the same in any session time zone, also on days when that zone changes its clocks.
    """
    ts = _c(ts)
    secs = F.unix_seconds(ts)
    offset = F.unix_seconds(F.from_utc_timestamp(ts, "America/New_York")) - secs
    local = secs + offset
    day = F.date_from_unix_date(F.floor(local / F.lit(SECONDS_PER_DAY)).cast("int")).cast("string")
    minute = F.floor(F.pmod(local, F.lit(SECONDS_PER_DAY)) / 60)
    hour = F.floor(minute / 60)
    clock = F.format_string("%02d:%02d", F.pmod(hour + 11, F.lit(12)) + 1, F.pmod(minute, F.lit(60)))
    half = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    abbrev = F.when(offset == F.lit(-4 * 3600), F.lit("EDT")).otherwise(F.lit("EST"))
    return F.when(ts.isNotNull(), F.concat_ws(" ", day, clock, half, abbrev))


def percent_label(fraction) -> Column:
    """A 0-1 fraction as percent text with two decimals, e.g. '66.67%'."""
    return F.format_string("%.2f%%", F.round(_c(fraction) * F.lit(100.0), 2))


def thousands_label(n) -> Column:
    """An integer with ',' every three digits, e.g. '1,234'."""
    return F.format_number(_c(n), 0)


def date_label(d) -> Column:
    """A date as 'MM/dd/yy'."""
    return F.date_format(_c(d), "MM/dd/yy")


def rate_label(x) -> Column:
    """A number with exactly two decimals, e.g. '1.25'."""
    x = _c(x)
    return F.when(x.isNotNull(), F.format_string("%.2f", x))
