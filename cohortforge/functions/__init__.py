"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from cohortforge.functions.expressions import (
    days_between,
    hours_after,
    is_missing,
    is_present,
    lenient_double,
    lenient_long,
    lenient_timestamp,
    normalize_code,
    null_if_nan,
    null_tokens_to_null,
    nulls_last_key,
)

__all__ = [
    "days_between",
    "hours_after",
    "is_missing",
    "is_present",
    "lenient_double",
    "lenient_long",
    "lenient_timestamp",
    "normalize_code",
    "null_if_nan",
    "null_tokens_to_null",
    "nulls_last_key",
]
