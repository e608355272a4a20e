"""Survey jobs: decode, reject, clean, check and preview landed survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.housing import PREVIEW_ROWS
from hearth.operators import survey as ops
from hearth.schemas import SURVEY_SCHEMA
from hearth.sources import landed
from hearth.sources import survey as decode
from hearth.sources.store import TableStore, read_csv


# Reference SQL (DuckDB) for the rows of ``ingest_survey``: keep responses with
# status 200 whose body is a non-empty array of arrays of strings or nulls, whose
# header has distinct names (nulls equal) including the required ones, and whose
# other arrays match the header's length; then one row per later array with
# fields found by header name, strict integers, the sentinel as null and the two
# ratios rounded half to even.
SURVEY_ROWS_SQL = """
WITH parsed AS (
    SELECT payload_id, survey_year, geo_level, http_status,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM survey_payloads
), grids AS (
    SELECT payload_id, survey_year, geo_level, CAST(doc AS VARCHAR[][]) AS grid
    FROM parsed
    WHERE http_status = 200
      AND json_type(doc) = 'ARRAY'
      AND json_array_length(doc) > 0
      AND list_bool_and(list_transform(json_extract(doc, '$[*]'), lambda r:
            json_type(r) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(r, '$[*]'), lambda x:
                  json_type(x) IN ('VARCHAR', 'NULL'))), true)))
), accepted AS (
    SELECT payload_id, survey_year, geo_level, grid[1] AS header, grid[2:] AS data
    FROM grids
    WHERE len(list_distinct(grid[1]))
          + CASE WHEN len(list_filter(grid[1], lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END = len(grid[1])
      AND list_has_all(grid[1], ['NAME', 'B19013_001E', 'B25077_001E', 'B25064_001E', 'B25003_001E',
                                 'B25003_002E', 'B25003_003E', 'B01003_001E', 'state'])
      AND coalesce(list_bool_and(list_transform(grid[2:], lambda r: len(r) = len(grid[1]))), true)
), fields AS (
    SELECT survey_year, geo_level, header, unnest(data) AS r
    FROM accepted
), typed AS (
    SELECT
        r[list_position(header, 'NAME')] AS state_name,
        r[list_position(header, 'state')] AS state_fips,
        r[list_position(header, 'area')] AS area_code,
        CAST(survey_year AS INTEGER) AS year,
        geo_level,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B19013_001E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B19013_001E')] AS BIGINT) END, -666666666) AS median_household_income,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B25077_001E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B25077_001E')] AS BIGINT) END, -666666666) AS median_home_value,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B25064_001E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B25064_001E')] AS BIGINT) END, -666666666) AS median_gross_rent,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B25003_001E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B25003_001E')] AS BIGINT) END, -666666666) AS total_occupied_units,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B25003_002E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B25003_002E')] AS BIGINT) END, -666666666) AS owner_occupied_units,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B25003_003E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B25003_003E')] AS BIGINT) END, -666666666) AS renter_occupied_units,
        nullif(CASE WHEN regexp_full_match(r[list_position(header, 'B01003_001E')], '-?[0-9]+')
                    THEN TRY_CAST(r[list_position(header, 'B01003_001E')] AS BIGINT) END, -666666666) AS total_population
    FROM fields
)
SELECT *,
       round_even(CAST(owner_occupied_units AS DOUBLE) / nullif(CAST(total_occupied_units AS DOUBLE), 0) * 100.0 * 10.0, 0)
           / 10.0 AS homeownership_rate,
       round_even(CAST(median_home_value AS DOUBLE) / nullif(CAST(median_household_income AS DOUBLE), 0) * 100.0, 0)
           / 100.0 AS price_to_income_ratio
FROM typed
"""


# Reference SQL (DuckDB) for ``clean_survey``: the rows above that carry income
# and home value, with exact copies collapsed.
CLEAN_SURVEY_SQL = (
    "SELECT DISTINCT * FROM (" + SURVEY_ROWS_SQL + ") AS rows\n"
    "WHERE median_household_income IS NOT NULL AND median_home_value IS NOT NULL\n"
)


def ingest_frame(payloads: DataFrame) -> DataFrame:
    return decode.survey_rows(decode.check_payloads(payloads))


def clean_frame(payloads: DataFrame) -> DataFrame:
    return ops.clean(ingest_frame(payloads))


def ingest_survey(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage every accepted response's rows, stacked over vintages, with derived ratios.

    Writes ``survey_payload_rejects`` and ``survey`` as new versions and returns
    the staged survey (columns of :data:`hearth.schemas.SURVEY_SCHEMA`).
    """
    store = TableStore(spark, root)
    checked = decode.check_payloads(landed.survey_payloads(spark, source_dir))
    store.write_parquet(decode.rejects(checked), "survey_payload_rejects")
    path = store.write_parquet(decode.survey_rows(checked), "survey")
    return spark.read.schema(SURVEY_SCHEMA).parquet(path)


def survey_payload_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses that cannot be used: bad status, body or header, or a ragged row."""
    return decode.rejects(decode.check_payloads(landed.survey_payloads(spark, source_dir)))


def clean_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked survey without exact repeats and without rows lacking income or home value."""
    return clean_frame(landed.survey_payloads(spark, source_dir))


def survey_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and year pairs the clean survey holds more than once. Columns: state_name, year, rows."""
    return (
        clean_survey(spark, source_dir)
        .groupBy("state_name", "year")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )


def survey_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vintage and level: payloads landed and accepted, rows decoded, names covered.

    Columns: survey_year, geo_level, payloads, accepted, rows, names, latest_landing.
    """
    checked = decode.check_payloads(landed.survey_payloads(spark, source_dir))
    per_payload = checked.groupBy("survey_year", "geo_level").agg(
        F.count("*").alias("payloads"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.max(F.when(F.col("reason").isNull(), F.col("landed_at"))).alias("latest_landing"),
    )
    rows = decode.decoded_rows(checked).groupBy(
        F.col("year").alias("survey_year"), "geo_level"
    ).agg(F.count("*").alias("rows"), F.count_distinct("state_name").alias("names"))
    return per_payload.join(rows, ["survey_year", "geo_level"], "left").select(
        F.col("survey_year").cast("int").alias("survey_year"),
        "geo_level",
        "payloads",
        "accepted",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
        "latest_landing",
    )


def preview_order(columns: list[str], leading: list[str]) -> list:
    rest = [c for c in columns if c not in leading]
    return [F.col(c).asc_nulls_last() for c in leading + rest]


def survey_preview(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the first 100 stacked survey rows by year and name as CSV with a header; return them."""
    store = TableStore(spark, root)
    rows = ingest_frame(landed.survey_payloads(spark, source_dir))
    order = preview_order(rows.columns, ["year", "state_name"])
    head = rows.orderBy(*order).limit(PREVIEW_ROWS)
    path = store.write_csv(head.coalesce(1), "survey_preview")
    return read_csv(spark, path, SURVEY_SCHEMA).orderBy(*order)


def staged_csv_roundtrip(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the clean survey as CSV with a header and read it back with declared types."""
    store = TableStore(spark, root)
    path = store.write_csv(clean_survey(spark, source_dir), "survey_csv")
    return read_csv(spark, path, SURVEY_SCHEMA)
