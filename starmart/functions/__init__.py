"""Column expressions used across the jobs; all run inside Spark's generated code."""

from starmart.functions.columns import (
    calendar_parts,
    decimal_of,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    int_of_decimal_text,
    sas_days_to_date,
    to_date_or_null,
    two_digit_month,
    weekday_number,
    whole_seconds,
)
