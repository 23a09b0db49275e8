"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from wordlake.functions.columns import (
    date_label,
    delta_bucket,
    eastern_time_label,
    epoch_to_date,
    epoch_to_timestamp,
    float_divide,
    guarded_ratio,
    null_if_zero,
    part_of_day,
    percent_label,
    rate_label,
    round_rate,
    row_uuid,
    thousands_label,
)
