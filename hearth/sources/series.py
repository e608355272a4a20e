"""Decode landed time-series responses.

A response body is a JSON object whose ``observations`` list holds objects with
string ``date`` and ``value`` fields. Validation and decoding are row-local
expressions on each payload row (JSON parsed once, checked with higher-order
functions), so no shuffle happens until observations are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import strict_date, strict_double, whole_json

# Reject reasons, in the order they are tested.
REASON_STATUS = "status"
REASON_BODY = "body"
REASON_SHAPE = "shape"
REASON_DATE = "date"
REASON_CONFLICT = "conflict"

# What is read of a body. Variants keep the JSON type of each field.
_DOCUMENT = "struct<observations: array<struct<date: variant, value: variant>>>"


def _texts(observation: Column) -> Column:
    """Date and value as text; null unless date is a string and value a string or null."""
    date, value = observation["date"], observation["value"]
    typed = (F.schema_of_variant(date) == "STRING") & F.schema_of_variant(value).isin("STRING", "VOID")
    return F.when(
        typed, F.struct(F.variant_get(date, "$", "string").alias("date"), F.variant_get(value, "$", "string").alias("value"))
    )


def check_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload with its verdict and its parsed observations.

    Columns: payload_id, series_id, landed_at, http_status, reason (null when the
    payload decodes), conflict (the list gives one date two different values),
    observations ``array<struct<date: date, value: double>>`` (null unless the
    payload decodes; empty when the list is missing or empty) and kept (the
    observations again, null when the payload conflicts).

    A missing ``date`` or ``value`` key, a number or a nested value fails the shape
    check. Of a repeated key the last value that fits counts. A body with a number of more
    than 1,000 digits can't be parsed.
    """
    known = ["payload_id", "series_id", "landed_at", "http_status"]
    parsed = payloads.select(*known, "body", whole_json(F.col("body"), _DOCUMENT).alias("doc"))
    extracted = parsed.select(*known, "body", "doc", F.transform("doc.observations", _texts).alias("elements"))
    elements = F.col("elements")
    status_bad = F.col("http_status").isNull() | (F.col("http_status") != 200)
    # A list that can't be read as one is null, as a missing one is; the keys tell them apart.
    keys = F.json_object_keys("body")
    unreadable = elements.isNull() & F.array_contains(keys, "observations")
    reason = (
        F.when(status_bad, F.lit(REASON_STATUS))
        # The parser forgives a bracket missing inside the document, the keys don't.
        .when(F.col("doc").isNull() | keys.isNull(), F.lit(REASON_BODY))
        .when(unreadable | F.exists(elements, lambda e: e.isNull()), F.lit(REASON_SHAPE))
        .when(F.exists(elements, lambda e: strict_date(e["date"]).isNull()), F.lit(REASON_DATE))
    )
    judged = extracted.select(*known, reason.alias("reason"), "elements")
    observations = F.when(
        F.col("reason").isNull(),
        F.coalesce(
            F.transform(
                elements,
                lambda e: F.struct(
                    F.try_to_date(e["date"], "yyyy-MM-dd").alias("date"), strict_double(e["value"]).alias("value")
                ),
            ),
            F.array().cast("array<struct<date: date, value: double>>"),
        ),
    )
    with_obs = judged.select(
        "payload_id", "series_id", "landed_at", "http_status", "reason", observations.alias("observations")
    )
    flagged = with_obs.withColumn("conflict", has_conflict(F.col("observations")))
    return flagged.withColumn("kept", F.when(~F.col("conflict"), F.col("observations")))


def has_conflict(observations: Column) -> Column:
    """True when one date appears with two different values (a null counts as a value)."""

    def neighbours(ordered: Column) -> Column:
        following = F.slice(ordered, F.lit(2), F.size(ordered))
        differ = F.zip_with(
            ordered, following, lambda a, b: (a["date"] == b["date"]) & ~a["value"].eqNullSafe(b["value"])
        )
        return F.exists(differ, lambda x: x)

    # Sorted, two values of one date are neighbours somewhere. The lambda sorts once.
    found = F.exists(F.array(F.sort_array(observations)), neighbours)
    return F.coalesce(found, F.lit(False))


def decoded_rows(checked: DataFrame) -> DataFrame:
    """One row per listed observation of every accepted payload, repeats kept.

    Rejected payloads carry a null list and explode to no rows. Filtering on
    ``reason`` instead would make the optimizer evaluate the checks twice.
    """
    return _explode(checked, "observations")


def kept_rows(checked: DataFrame) -> DataFrame:
    """Observations of accepted payloads that list no date with two different values."""
    return _explode(checked, "kept")


def _explode(checked: DataFrame, column: str) -> DataFrame:
    # The outer form keeps the optimizer from inferring a non-empty filter on the
    # list and pushing it, with the whole check, below the projection. Null and
    # empty lists give one null row, removed after the explode (accepted dates
    # are never null).
    rows = checked.select("payload_id", "series_id", "landed_at", F.inline_outer(column))
    return rows.where(F.col("date").isNotNull())


def rejects(checked: DataFrame, include_conflicts: bool = True) -> DataFrame:
    """Payloads that cannot be used, with the first reason that applies."""
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("conflict"), F.lit(REASON_CONFLICT)) if include_conflicts else F.lit(None),
    )
    # The reason passes through a one-row explode so the filter on it stays above
    # the checks; pushed below them, it would repeat every check once more.
    rows = checked.select(
        "payload_id", "series_id", "landed_at", "http_status", F.explode_outer(F.array(reason)).alias("reason")
    )
    return rows.where(F.col("reason").isNotNull())


def kept_payloads(checked: DataFrame) -> DataFrame:
    """Accepted payloads that list no date with two different values."""
    rows = checked.select(*[c for c in checked.columns if c != "kept"], F.explode_outer(F.array("kept")).alias("kept"))
    return rows.where(F.col("kept").isNotNull())


def pack(checked: DataFrame, start: str | None) -> DataFrame:
    """The observations of :func:`kept_rows` from ``start`` on, those of one response in one row.

    Columns: series_id, payload_id, landed_at, dates and values, in the order of the dates. A
    row of lists takes a fraction of the room of its single observations when it is shuffled or sorted.
    """
    listed = F.col("kept")
    if start is not None:
        listed = F.filter(listed, lambda o: o["date"] >= F.lit(start).cast("date"))
    rows = kept_payloads(checked).select("series_id", "payload_id", "landed_at", F.sort_array(listed).alias("listed"))
    dates, values = F.col("listed.date").alias("dates"), F.col("listed.value").alias("values")
    return rows.where(F.size("listed") > 0).select("series_id", "payload_id", "landed_at", dates, values)
