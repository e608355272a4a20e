"""Decode landed survey responses.

A body is a JSON array of arrays of strings or nulls; the first array is the
header. Fields are found by header name, so column order may vary between
responses. Validation and field lookup are row-local; rows are produced by one
``posexplode`` per payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import ratio, round_half_even, strict_bigint, whole_json
from hearth.housing import (
    SUPPRESSED,
    SURVEY_AREA_FIELD,
    SURVEY_MEASURES,
    SURVEY_NAME_FIELD,
    SURVEY_REQUIRED_FIELDS,
    SURVEY_STATE_FIELD,
)
from hearth.schemas import names, SURVEY_COLUMNS

REASON_STATUS = "status"
REASON_BODY = "body"
REASON_HEADER = "header"
REASON_RAGGED = "ragged"

# JSON types of a list of strings or nulls.
_ROW_TYPES = ["ARRAY<STRING>", "ARRAY<VOID>"]


def _row(item: Column) -> Column:
    return F.when(F.schema_of_variant(item).isin(*_ROW_TYPES), F.variant_get(item, "$", "array<string>"))


def _index_of(field: str) -> Column:
    return F.array_position(F.col("header"), F.lit(field)).cast("int")


def check_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload: its verdict, header and data arrays.

    Columns: payload_id, survey_year, geo_level, requested_state, landed_at,
    http_status, reason (null when accepted), header ``array<string>`` and
    ``grid`` (all arrays, header first; null unless accepted).
    """
    known = ["payload_id", "survey_year", "geo_level", "requested_state", "landed_at", "http_status"]
    read = payloads.select(*known, F.transform(whole_json(F.col("body"), "array<variant>"), _row).alias("grid"))
    with_grid = read.select(
        "*",
        F.coalesce((F.size("grid") > 0) & F.forall("grid", lambda r: r.isNotNull()), F.lit(False)).alias("grid_ok"),
        F.get("grid", F.lit(0)).alias("header"),
    )
    header = F.col("header")
    header_bad = (F.size(F.array_distinct(header)) < F.size(header)) | ~F.forall(
        F.array(*[F.lit(f) for f in SURVEY_REQUIRED_FIELDS]), lambda f: F.coalesce(F.array_contains(header, f), F.lit(False))
    )
    ragged = F.exists(F.slice("grid", 2, F.greatest(F.size("grid") - 1, F.lit(1))), lambda r: F.size(r) != F.size(header))
    status_bad = F.col("http_status").isNull() | (F.col("http_status") != 200)
    reason = (
        F.when(status_bad, F.lit(REASON_STATUS))
        .when(~F.col("grid_ok"), F.lit(REASON_BODY))
        .when(header_bad, F.lit(REASON_HEADER))
        .when(F.coalesce(ragged, F.lit(False)), F.lit(REASON_RAGGED))
    )
    judged = with_grid.select(*known, reason.alias("reason"), "header", "grid")
    accepted = F.col("reason").isNull()
    return judged.select(
        *known, "reason",
        F.when(accepted, F.col("header")).alias("header"),
        F.when(accepted, F.col("grid")).alias("grid"),
    )


def _measure(text: Column) -> Column:
    value = strict_bigint(text)
    return F.when(value != F.lit(SUPPRESSED), value)


def decoded_rows(checked: DataFrame) -> DataFrame:
    """One typed survey row per data array of every accepted payload, repeats kept.

    The suppression marker becomes null before the two ratios are derived.
    """
    # ``grid`` is null for rejected payloads, which then explode to no rows. No
    # filter on ``reason`` is used: the optimizer would push it into the scan and
    # evaluate the whole check a second time.
    # Field positions are looked up once per payload, before the rows are exploded.
    indexed = checked.select(
        "payload_id",
        "landed_at",
        "survey_year",
        "geo_level",
        "grid",
        _index_of(SURVEY_NAME_FIELD).alias("i_name"),
        _index_of(SURVEY_STATE_FIELD).alias("i_state"),
        _index_of(SURVEY_AREA_FIELD).alias("i_area"),
        *[_index_of(code).alias(f"i_{code}") for code, _ in SURVEY_MEASURES],
    )
    # The outer form keeps the optimizer from pushing an inferred non-empty
    # filter, with the whole check, below the projection; the null row it gives
    # for rejected payloads fails ``pos > 0``.
    positioned = indexed.select(
        *[c for c in indexed.columns if c != "grid"],
        F.posexplode_outer("grid").alias("pos", "row"),
    ).where(F.col("pos") > 0)

    def field(index: str) -> Column:
        return F.when(F.col(index) > 0, F.element_at("row", F.col(index)))

    typed = positioned.select(
        "payload_id",
        "landed_at",
        field("i_name").alias("state_name"),
        field("i_state").alias("state_fips"),
        field("i_area").alias("area_code"),
        F.col("survey_year").cast("int").alias("year"),
        "geo_level",
        *[_measure(field(f"i_{code}")).alias(name) for code, name in SURVEY_MEASURES],
    )
    return with_ratios(typed)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the ownership rate (percent, 1 place) and price-to-income ratio (2 places)."""
    rate = round_half_even(ratio(F.col("owner_occupied_units"), F.col("total_occupied_units")) * F.lit(100.0), 1)
    price = round_half_even(ratio(F.col("median_home_value"), F.col("median_household_income")), 2)
    return df.select(
        *[c for c in df.columns if c not in ("homeownership_rate", "price_to_income_ratio")],
        rate.alias("homeownership_rate"),
        price.alias("price_to_income_ratio"),
    )


def survey_rows(checked: DataFrame) -> DataFrame:
    """:func:`decoded_rows` in the staged survey column order."""
    return decoded_rows(checked).select(*names(SURVEY_COLUMNS))


def rejects(checked: DataFrame) -> DataFrame:
    """Payloads that cannot be used, with the first reason that applies."""
    # The reason passes through a one-row explode so the filter on it stays above
    # the checks; pushed below them, it would repeat every check once more.
    rows = checked.select(
        "payload_id", "survey_year", "geo_level", "requested_state", "landed_at", "http_status",
        F.explode_outer(F.array("reason")).alias("reason"),
    )
    return rows.where(F.col("reason").isNotNull())
