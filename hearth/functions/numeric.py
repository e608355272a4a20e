"""Strict number parsing, guarded division and half-to-even rounding.

Spark's ``try_cast`` is more lenient than the sources' rules (it reads ``'1d'``
as 1.0 and trims blanks), so text is checked against a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optional fraction, optional exponent: "-12", "3.5", "1e3".
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Optional minus and digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strict_double(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strict_bigint(text: Column) -> Column:
    """``text`` as a bigint when it is an optional minus and digits, else null.

    Values outside the bigint range also give null.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when either is null or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(x: Column, places: int) -> Column:
    """Scale by ``10**places``, round to an integer with ties to even, scale back.

    This is not Spark's ``round``/``bround``, which round the decimal value:
    1.015 is stored as 1.01499..., and scaling first gives 101.49999... -> 1.01.
    """
    scale = float(10**places)
    if places == 0:
        return F.rint(x)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
