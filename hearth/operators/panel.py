"""Join the yearly sources into the region-by-year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import ratio
from hearth.housing import NATIONAL_SERIES
from hearth.operators.broadcast import calendar_year_table
from hearth.schemas import PANEL_COLUMNS, names


def _finish(joined: DataFrame, national: DataFrame) -> DataFrame:
    with_series = joined.join(calendar_year_table(national), "year", "left")
    exact_ratio = ratio(F.col("median_home_value"), F.col("median_household_income"))
    out = [
        exact_ratio.alias(n) if n == "price_to_income_ratio" else F.col(n)
        for n in names(PANEL_COLUMNS)
    ]
    return with_series.select(*out)


def join_panel(index_yearly: DataFrame, survey: DataFrame, national: DataFrame) -> DataFrame:
    """Inner join index and survey on exact name and year, then add the national series.

    One output row per matching pair. ``national`` has one row per calendar year
    and is broadcast. Index and survey are merged: the planner takes yearly means for
    small, as it can't see that a region has many years, and would broadcast them all.
    """
    idx = index_yearly.select("region_name", "year", "zhvi").hint("merge")
    joined = idx.join(
        survey,
        (idx["region_name"] == survey["state_name"]) & (idx["year"] == survey["year"]),
        "inner",
    ).drop(survey["year"])
    return _finish(joined, national)


def join_panel_by_code(index_yearly_by_code: DataFrame, survey: DataFrame, national: DataFrame) -> DataFrame:
    """As :func:`join_panel`, matching on state code, area code (nulls equal) and year."""
    idx = index_yearly_by_code.select("state_code_fips", "area_code", "year", "zhvi", "region_name").hint("merge")
    cond = (
        (idx["state_code_fips"] == survey["state_fips"])
        & idx["area_code"].eqNullSafe(survey["area_code"])
        & (idx["year"] == survey["year"])
    )
    joined = idx.join(survey, cond, "inner").drop(survey["year"]).drop(idx["area_code"]).drop("state_code_fips")
    return _finish(joined, national)


def with_postal_codes(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Add state_abbrev by exact state_name match; null when the name has no code."""
    lookup = codes.groupBy("state_name").agg(F.min("state_abbrev").alias("state_abbrev"))
    return panel.join(lookup, "state_name", "left").select(*panel.columns, "state_abbrev")


def series_columns() -> list[str]:
    return list(NATIONAL_SERIES)
