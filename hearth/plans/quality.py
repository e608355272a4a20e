"""Profiles, schema checks and data-quality reports of staged, clean and panel tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.housing import DEFAULT_START, SUPPRESSED
from hearth.operators import index as index_ops
from hearth.operators import panel as panel_ops
from hearth.operators import quality as q
from hearth.operators import survey as survey_ops
from hearth.plans import index as index_plans
from hearth.plans import series as series_plans
from hearth.plans import survey as survey_plans
from hearth.sources import index as wide_index
from hearth.sources import landed
from hearth.sources.store import materialize

# ---------------------------------------------------------------- source profiles


def _profile(df: DataFrame, source: str, region: str, date_col: str | None, year_col: str | None, approx: bool):
    year = F.year(date_col) if date_col else F.col(year_col)
    regions = (
        F.approx_count_distinct(region, 0.01).cast("double") if approx else F.count_distinct(region).cast("bigint")
    )
    return df.agg(
        F.lit(source).alias("source"),
        F.count("*").alias("rows"),
        regions.alias("regions"),
        F.array_sort(F.collect_set(year.cast("int"))).alias("years"),
        (F.min(date_col) if date_col else F.lit(None).cast("date")).alias("first_date"),
        (F.max(date_col) if date_col else F.lit(None).cast("date")).alias("last_date"),
    )


def _index_profile(wide: DataFrame, start: str | None, approx: bool) -> DataFrame:
    """Profile of the long index computed on the wide rows.

    The long form has one row per wide row and month column, so its row count,
    years and date range follow from the month columns kept; only the distinct
    names need the rows themselves. This avoids unpivoting the largest table.
    """
    months = wide_index.month_columns(wide, start)
    n = len(months)
    years = sorted({d.year for _, d in months})
    regions = (
        F.approx_count_distinct("region_name", 0.01).cast("double")
        if approx
        else F.count_distinct("region_name").cast("bigint")
    )
    stats = wide.agg(F.count("*").alias("wide_rows"), regions.alias("regions"))
    has_rows = (F.col("wide_rows") > 0) & F.lit(n > 0)
    first = F.lit(months[0][1] if months else None).cast("date")
    last = F.lit(max(d for _, d in months) if months else None).cast("date")
    first = F.lit(min(d for _, d in months)).cast("date") if months else first
    return stats.select(
        F.lit("index").alias("source"),
        (F.col("wide_rows") * F.lit(n)).cast("bigint").alias("rows"),
        F.when(has_rows, F.col("regions")).otherwise(F.lit(0).cast(stats.schema["regions"].dataType)).alias("regions"),
        F.when(has_rows, F.array(*[F.lit(y) for y in years]).cast("array<int>"))
        .otherwise(F.array().cast("array<int>"))
        .alias("years"),
        F.when(has_rows, first).alias("first_date"),
        F.when(has_rows, last).alias("last_date"),
    )


def _source_profile(spark: SparkSession, source_dir: str, start: str, approx: bool) -> DataFrame:
    series = series_plans.ingest_frame(landed.series_payloads(spark, source_dir), start)
    survey = survey_plans.ingest_frame(landed.survey_payloads(spark, source_dir))
    return (
        _profile(series, "series", "series_id", "date", None, approx)
        .unionByName(_profile(survey, "survey", "state_name", None, "year", approx))
        .unionByName(_index_profile(landed.home_value_wide(spark, source_dir), start, approx))
    )


def source_profile(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Rows, distinct regions or series, years and date range of each staged source."""
    return _source_profile(spark, source_dir, start, approx=False)


def approx_source_profile(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """:func:`source_profile` with HyperLogLog++ region counts (about 1% relative error)."""
    return _source_profile(spark, source_dir, start, approx=True)


# ---------------------------------------------------------------- schema check

SERIES_PAYLOAD_TYPES = {
    "payload_id": "bigint",
    "series_id": "string",
    "landed_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
SURVEY_PAYLOAD_TYPES = {
    "payload_id": "bigint",
    "survey_year": "int",
    "geo_level": "string",
    "landed_at": "timestamp",
    "http_status": "int",
    "body": "string",
}


def _schema_rows(table: str, schema: T.StructType, required: dict[str, str]) -> list[tuple]:
    found = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for name, kind in found.items():
        expected = required.get(name)
        rows.append((table, name, expected, kind, expected is None or expected == kind))
    for name, expected in required.items():
        if name not in found:
            rows.append((table, name, expected, None, False))
    return rows


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the landed tables' column types with what the jobs need; reads file footers only.

    Columns: table_name, column_name, expected (null when not required), found
    (null when missing), ok.
    """
    wide = landed.home_value_wide(spark, source_dir).schema
    index_required = {"region_name": "string"}
    index_required.update({c: "double" for c in wide.fieldNames() if wide_index.column_date(c) is not None})
    rows = (
        _schema_rows(landed.SERIES_PAYLOADS, landed.series_payloads(spark, source_dir).schema, SERIES_PAYLOAD_TYPES)
        + _schema_rows(landed.SURVEY_PAYLOADS, landed.survey_payloads(spark, source_dir).schema, SURVEY_PAYLOAD_TYPES)
        + _schema_rows(landed.HOME_VALUE_WIDE, wide, index_required)
    )
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected string, found string, ok boolean"
    )


# ---------------------------------------------------------------- quality report


def quality_report(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Violation counts of the data-quality rules over staged, clean and panel tables.

    Columns: table_name, rule, column_name, violations.
    """
    # The survey and the panel are staged once. The long index isn't: it takes many times
    # the room of the wide rows it is made from, and only regions in several rows can repeat.
    ingest = materialize(spark, survey_plans.ingest_frame(landed.survey_payloads(spark, source_dir)))
    wide = landed.home_value_wide(spark, source_dir)
    copied_index = index_ops.copied(index_plans.packed_frame(wide, start))
    clean_survey = survey_ops.clean(ingest)
    clean_index = index_plans.clean_frame(wide, start)
    index_yearly = index_plans.yearly_frame(wide, start)
    national = series_plans.national_frame(landed.series_payloads(spark, source_dir), start)
    panel = materialize(spark, panel_ops.join_panel(index_yearly, clean_survey, national))

    panel_rules = (
        q.nulls(panel, "build_panel", ["state_name"])
        + q.nonpositive(["price_to_income_ratio", "zhvi"])
        + q.sentinel(panel, SUPPRESSED)
        + [("empty", None, F.when(F.count("*") == 0, F.lit(1)).otherwise(F.lit(0)))]
    )
    parts = [
        q.duplicates(ingest, "ingest_survey"),
        q.duplicates(index_ops.unpack(copied_index), "reshape_index"),
        q.duplicates(clean_survey, "clean_survey"),
        q.duplicates(index_ops.clean(copied_index), "clean_index"),
        q.duplicates(panel, "build_panel"),
        q.metrics(clean_survey, "clean_survey", q.nulls(clean_survey, "clean_survey", ["median_household_income", "median_home_value"])),
        q.metrics(clean_index, "clean_index", q.nulls(clean_index, "clean_index", ["zhvi"])),
        q.metrics(panel, "build_panel", panel_rules),
        q.repeated_keys(panel, "build_panel", ["state_name", "year"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
