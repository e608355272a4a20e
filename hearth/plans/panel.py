"""Panel jobs: build, store, load and check the region-by-year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.housing import DEFAULT_START, NATIONAL_SERIES
from hearth.operators import index as index_ops
from hearth.operators import panel as ops
from hearth.plans import index as index_plans
from hearth.plans import series as series_plans
from hearth.plans import survey as survey_plans
from hearth.schemas import PANEL_SCHEMA
from hearth.sources import landed
from hearth.sources.store import TableStore, read_csv, read_version


# Reference SQL (DuckDB) for ``build_panel``: index yearly means meet the clean
# survey on exact name and year; each year gets the six national series' yearly
# means; the price-to-income ratio is recomputed unrounded.
BUILD_PANEL_SQL = (
    "WITH idx AS (" + index_plans.INDEX_YEARLY_MEANS_SQL + "),\n"
    "sv AS (" + survey_plans.CLEAN_SURVEY_SQL + "),\n"
    "upserted AS (" + series_plans.UPSERTED_SERIES_SQL + "),\n"
    "nat AS (\n"
    "    SELECT CAST(year(date) AS INTEGER) AS year,\n"
    + ",\n".join(f"        avg(value) FILTER (WHERE series_id = '{s}') AS {s}" for s in NATIONAL_SERIES)
    + "\n    FROM upserted GROUP BY year(date)\n)\n"
    "SELECT idx.region_name, idx.year, idx.zhvi, sv.state_name, sv.state_fips, sv.area_code, sv.geo_level,\n"
    "       sv.median_household_income, sv.median_home_value, sv.median_gross_rent, sv.total_occupied_units,\n"
    "       sv.owner_occupied_units, sv.renter_occupied_units, sv.total_population, sv.homeownership_rate,\n"
    "       CAST(sv.median_home_value AS DOUBLE) / nullif(CAST(sv.median_household_income AS DOUBLE), 0)\n"
    "           AS price_to_income_ratio,\n"
    "       " + ", ".join(f"nat.{s}" for s in NATIONAL_SERIES) + "\n"
    "FROM idx JOIN sv ON idx.region_name = sv.state_name AND idx.year = sv.year\n"
    "LEFT JOIN nat ON nat.year = idx.year\n"
)


def panel_frame(
    spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START, year: int | None = None
) -> DataFrame:
    """The panel as a lazy plan over the landed tables.

    ``start`` is the date floor of the series and index months (default
    2000-01-01); None keeps every landed date. With ``year`` it is that year's
    panel, and only its twelve index months are read.
    """
    first, last = start, None
    if year is not None:
        first, last = max(f"{year:04}-01-01", start or ""), f"{year:04}-12-31"
    index_yearly = index_plans.yearly_frame(landed.home_value_wide(spark, source_dir), first, last)
    survey = survey_plans.clean_frame(landed.survey_payloads(spark, source_dir))
    national = series_plans.national_frame(landed.series_payloads(spark, source_dir), start)
    return ops.join_panel(index_yearly, survey, national)


def store_panel(spark: SparkSession, panel: DataFrame, root: str | None = None, csv_copy: bool = True) -> str:
    """Write ``panel`` as a new Parquet version partitioned by year (and a CSV copy)."""
    store = TableStore(spark, root)
    path = store.write_parquet(panel, "panel", partition_by=["year"])
    if csv_copy:
        stored = read_panel(spark, path)
        store.write_csv(stored, "panel_csv")
    return path


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel in its own column order, year typed as int."""
    return read_version(spark, path, PANEL_SCHEMA)


def load_panel(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The current stored panel, as last built or refreshed under ``root``."""
    path = TableStore(spark, root).current("panel")
    if path is None:
        raise FileNotFoundError("no stored panel yet; run build_panel first")
    return read_panel(spark, path)


def build_panel(spark: SparkSession, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START) -> DataFrame:
    """Build the region-by-year panel, store it (Parquet by year, plus CSV) and return it.

    Index yearly means meet the clean survey on exact name and year; the six
    national series' yearly means are added by year. price_to_income_ratio is
    recomputed unrounded from the survey's home value and income.
    """
    path = store_panel(spark, panel_frame(spark, source_dir, start), root)
    return read_panel(spark, path)


def panel_csv_copy(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The CSV copy of the current panel, read with declared types."""
    path = TableStore(spark, root).current("panel_csv")
    return read_csv(spark, path, PANEL_SCHEMA)


def panel_by_code_frame(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    clean_long = index_plans.code_frame(landed.home_value_wide(spark, source_dir), start)
    index_yearly = index_ops.yearly_means_by_code(clean_long)
    survey = survey_plans.clean_frame(landed.survey_payloads(spark, source_dir))
    national = series_plans.national_frame(landed.series_payloads(spark, source_dir), start)
    return ops.join_panel_by_code(index_yearly, survey, national)


def build_panel_by_code(
    spark: SparkSession, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START
) -> DataFrame:
    """Build and store the panel matching index and survey on state and area codes.

    Spelling differences of names (case, accents, spaces) do not matter here.
    """
    store = TableStore(spark, root)
    path = store.write_parquet(panel_by_code_frame(spark, source_dir, start), "panel_by_code", partition_by=["year"])
    return read_panel(spark, path)


def panel_with_codes(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """Every panel row once with its postal code (null for names without one)."""
    return ops.with_postal_codes(panel_frame(spark, source_dir, start), landed.state_codes(spark, source_dir))


def panel_coverage(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """Each name and year of the index or survey: where it occurs and whether it reaches the panel.

    Columns: name, year, in_index, in_survey, in_panel.
    """
    idx = (
        index_plans.yearly_frame(landed.home_value_wide(spark, source_dir), start)
        .select(F.col("region_name").alias("name"), "year", F.lit(True).alias("in_index"))
    )
    srv = (
        survey_plans.clean_frame(landed.survey_payloads(spark, source_dir))
        .where(F.col("state_name").isNotNull())
        .select(F.col("state_name").alias("name"), "year")
        .distinct()
        .withColumn("in_survey", F.lit(True))
    )
    both = idx.join(srv, ["name", "year"], "full")
    in_index = F.coalesce("in_index", F.lit(False))
    in_survey = F.coalesce("in_survey", F.lit(False))
    return both.select(
        "name", "year", in_index.alias("in_index"), in_survey.alias("in_survey"), (in_index & in_survey).alias("in_panel")
    )


def panel_key_check(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """Name and year pairs with more than one panel row. Columns: state_name, year, rows."""
    return (
        panel_frame(spark, source_dir, start)
        .groupBy("state_name", "year")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )


def missing_postal_codes(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """State-level panel names without a postal code, with their number of panel years."""
    panel = panel_frame(spark, source_dir, start).where(F.col("geo_level") == "state")
    codes = landed.state_codes(spark, source_dir).select("state_name")
    return (
        panel.join(codes, "state_name", "left_anti")
        .where(F.col("state_name").isNotNull())
        .groupBy("state_name")
        .agg(F.count_distinct("year").alias("years"))
    )


def panel_parquet_roundtrip(
    spark: SparkSession, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START
) -> DataFrame:
    """Store the panel partitioned by year and read it back in its own column order."""
    path = store_panel(spark, panel_frame(spark, source_dir, start), root, csv_copy=False)
    return read_panel(spark, path)


# Reference SQL (DuckDB) for ``region_list``: distinct non-null names in code point order.
REGION_LIST_SQL = (
    "WITH panel AS (" + BUILD_PANEL_SQL + ")\n"
    "SELECT DISTINCT state_name FROM panel WHERE state_name IS NOT NULL ORDER BY state_name\n"
)

# Reference SQL (DuckDB) for ``panel_years``: distinct years, ascending.
PANEL_YEARS_SQL = "WITH panel AS (" + BUILD_PANEL_SQL + ")\nSELECT DISTINCT year FROM panel ORDER BY year\n"


def region_list(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """Distinct non-null panel names, by code point, for the region selector."""
    return (
        panel_frame(spark, source_dir, start)
        .select("state_name")
        .where(F.col("state_name").isNotNull())
        .distinct()
        .orderBy("state_name")
    )


def panel_years(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """Distinct panel years, ascending, for the year selector."""
    return panel_frame(spark, source_dir, start).select("year").distinct().orderBy("year")


__all__ = [
    "panel_frame",
    "store_panel",
    "read_panel",
    "load_panel",
    "build_panel",
    "build_panel_by_code",
    "panel_with_codes",
    "panel_coverage",
    "panel_key_check",
    "missing_postal_codes",
    "panel_parquet_roundtrip",
    "region_list",
    "panel_years",
]
