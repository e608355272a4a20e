"""Rule counts for data-quality reports. Every count is one aggregation over its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.housing import SUPPRESSED

REPORT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def _rows(df: DataFrame, table: str, metrics: list[tuple[str, str | None, F.Column]]) -> DataFrame:
    """Evaluate ``metrics`` (rule, column, aggregate) in one pass and return one row per metric."""
    if not metrics:
        raise ValueError("no metrics")
    agg = df.agg(*[m.cast("bigint").alias(f"m{i}") for i, (_, _, m) in enumerate(metrics)])
    entries = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.lit(col).cast("string").alias("column_name"),
                F.col(f"m{i}").alias("violations"),
            )
            for i, (rule, col, _) in enumerate(metrics)
        ]
    )
    return agg.select(F.inline(entries))


def duplicates(df: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first among rows equal in every column (nulls equal)."""
    copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("n"))
    return _rows(copies, table, [("duplicate", None, F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))])


def nulls(df: DataFrame, table: str, columns: list[str]) -> list[tuple[str, str, F.Column]]:
    return [("null", c, F.count_if(F.col(c).isNull())) for c in columns]


def nonpositive(columns: list[str]) -> list[tuple[str, str, F.Column]]:
    return [("nonpositive", c, F.count_if(F.col(c) <= 0)) for c in columns]


def sentinel(df: DataFrame, marker: int) -> list[tuple[str, str, F.Column]]:
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return [("sentinel", c, F.count_if(F.col(c) == F.lit(marker))) for c in numeric]


def metrics(df: DataFrame, table: str, rules: list[tuple[str, str | None, F.Column]]) -> DataFrame:
    return _rows(df, table, rules)


def repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key combinations held by more than one row."""
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return _rows(per_key, table, [("key", None, F.count_if(F.col("n") > 1))])


def panel_faults(panel: DataFrame) -> DataFrame:
    """Add ``faults``: the names of the rules that a panel row breaks, none for a good row.

    A null breaks no rule. A window holds the rows of one region and year.
    """
    numeric = [F.col(f.name) == SUPPRESSED for f in panel.schema.fields if isinstance(f.dataType, T.NumericType)]
    same_key = Window.partitionBy("region_name", "year")
    rules = {
        "repeated key": F.count("*").over(same_key) > 1,
        "nonpositive zhvi": F.col("zhvi") <= 0,
        "nonpositive price_to_income_ratio": F.col("price_to_income_ratio") <= 0,
        "suppressed value": F.exists(F.array(*numeric), lambda x: F.coalesce(x, F.lit(False))),
    }
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])
    return panel.withColumn("faults", F.array_compact(names))
