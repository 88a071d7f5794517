"""Column expressions shared by every job: the integer rule, key cleaning,
cancellation reasons and raw CSV line splitting."""

from tarmac.functions.columns import (
    REASON_CARRIER,
    REASON_NAS,
    REASON_NONE,
    REASON_SECURITY,
    REASON_WEATHER,
    blank_to_null,
    cancellation_code_text,
    cancelled_flag,
    int32_or_null,
    is_bad_measure,
    is_header_year,
    reason_label,
)
from tarmac.functions.csvline import RAW_FIELDS, split_csv_line

__all__ = [
    "RAW_FIELDS",
    "REASON_CARRIER",
    "REASON_NAS",
    "REASON_NONE",
    "REASON_SECURITY",
    "REASON_WEATHER",
    "blank_to_null",
    "cancellation_code_text",
    "cancelled_flag",
    "int32_or_null",
    "is_bad_measure",
    "is_header_year",
    "reason_label",
    "split_csv_line",
]
