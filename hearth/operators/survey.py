"""Survey operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.clean import distinct_rows, require


def clean(survey: DataFrame) -> DataFrame:
    """Collapse rows equal in every column, then require income and home value.

    Filtering first gives the same rows (the filter looks at one row at a time)
    and shuffles less.
    """
    return distinct_rows(require(survey, ["median_household_income", "median_home_value"]))


def latest_responses(rows: DataFrame) -> DataFrame:
    """Per survey region and year, only the rows of the latest response that lists it.

    A region is one state_name, state_fips and area_code, nulls equal. ``rows`` carry the
    landed_at and payload_id of their response; of equal times the larger id is later.
    """
    landing = F.struct("landed_at", "payload_id")
    region = Window.partitionBy("state_name", "state_fips", "area_code", "year")
    return rows.withColumn("latest", F.max(landing).over(region)).where(landing == F.col("latest")).drop("latest")
