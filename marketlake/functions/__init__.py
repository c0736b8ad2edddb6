"""Column expressions: text coercion and derived measures."""

from marketlake.functions.coerce import (
    MISSING_TOKENS,
    is_missing,
    is_missing_text,
    null_missing,
    number_or_null,
    number_or_zero,
    timestamp_or_null,
    trim_space,
    whole_number_or_null,
    whole_number_or_zero,
)
from marketlake.functions.measures import delivery_days, order_month, order_year, total_order_value

__all__ = [
    "MISSING_TOKENS",
    "delivery_days",
    "is_missing",
    "is_missing_text",
    "null_missing",
    "number_or_null",
    "number_or_zero",
    "order_month",
    "order_year",
    "timestamp_or_null",
    "total_order_value",
    "trim_space",
    "whole_number_or_null",
    "whole_number_or_zero",
]
