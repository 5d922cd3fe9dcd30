"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from bazaar.functions.columns import (
    TIMESTAMP_FORMAT,
    collapse_whitespace,
    decimal_from_text,
    flatten_line_breaks,
    is_blank,
    is_missing,
    month_key,
    parse_timestamp,
    strip_unicode,
    sunday_week,
    weekday_monday1,
    whole_days_between,
)
