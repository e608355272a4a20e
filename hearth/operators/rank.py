"""Top-k rankings.

A single ranking uses ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge, never a full sort. Rankings per group
use ``row_number() <= k`` over a window, which Spark plans with a group limit
applied before the shuffle, so only k rows per group and task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(value: str, descending: bool, tie: str) -> list[Column]:
    first = F.col(value).desc() if descending else F.col(value).asc()
    return [first, F.col(tie).asc()]


def top_k(df: DataFrame, value: str, k: int, descending: bool = True, tie: str = "state_name") -> DataFrame:
    """The first ``k`` rows with a non-null ``value`` and their 1-based ``rank``."""
    order = _order(value, descending, tie)
    head = df.where(F.col(value).isNotNull()).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], value: str, k: int, descending: bool = True, tie: str = "state_name"
) -> DataFrame:
    """Per ``group``, the first ``k`` rows with a non-null ``value`` and their ``rank``."""
    order = _order(value, descending, tie)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.where(F.col(value).isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)
