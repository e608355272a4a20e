"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from hearth.functions.numeric import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ratio,
    round_half_even,
    strict_bigint,
    strict_double,
)
from hearth.functions.dates import DATE_PATTERN, strict_date
from hearth.functions.json import whole_json

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "DATE_PATTERN",
    "ratio",
    "round_half_even",
    "strict_bigint",
    "strict_double",
    "strict_date",
    "whole_json",
]
