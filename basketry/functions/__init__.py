"""Column expressions shared by the jobs: request text, money, time and keys."""

from basketry.functions.keys import email_key, usable_token
from basketry.functions.numbers import (
    CANONICAL_INT_PATTERN,
    NUMERIC_PATTERN,
    canonical_int,
    is_canonical_int,
    is_numeric,
    numeric_value,
    truncated,
    whole_value,
)
from basketry.functions.time import hour_start, utc_date

__all__ = [
    "CANONICAL_INT_PATTERN",
    "NUMERIC_PATTERN",
    "canonical_int",
    "email_key",
    "hour_start",
    "is_canonical_int",
    "is_numeric",
    "numeric_value",
    "truncated",
    "usable_token",
    "utc_date",
    "whole_value",
]
