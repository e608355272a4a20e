"""Generic cleaning steps: whole-row deduplication and required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; nulls compare equal.

    Planned as a hash aggregate on all columns with a map-side partial step, so
    a large group of copies shrinks before it is shuffled.
    """
    return df.dropDuplicates()


def require(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
