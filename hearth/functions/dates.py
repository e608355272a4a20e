"""Strict calendar-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """``text`` as a date when it is a valid ``YYYY-MM-DD`` calendar date, else null."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
