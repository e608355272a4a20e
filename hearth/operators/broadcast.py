"""Broadcast join sides whose size has a fixed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_year_table(df: DataFrame) -> DataFrame:
    """Hint a table keyed by calendar year for broadcast.

    Years come from four-digit ``YYYY`` dates, so such a table has at most
    10,000 rows whatever the input size.
    """
    return F.broadcast(df)
