"""Checks of landed tables on small hand-written rows: schemas, repeats, malformed responses."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from hearth.operators.index import repeated_rows
from hearth.plans.quality import schema_check
from hearth.sources import series


def test_schema_check_finds_text_in_month_columns(spark, tmp_path):
    kind = "payload_id long, series_id string, landed_at timestamp, http_status int"
    spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/series_payloads.parquet")
    spark.createDataFrame([], "payload_id int").write.parquet(f"{tmp_path}/survey_payloads.parquet")
    kind = "region_name string, m2020_01_31 double, m2020_01_15 string, m2020_02_31 string, metro int"
    spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/home_value_wide.parquet")
    found = {(r.table_name, r.column_name): (r.expected, r.found, r.ok) for r in schema_check(spark, str(tmp_path)).collect()}
    index = {name: row for (table, name), row in found.items() if table == "home_value_wide"}
    assert index == {
        "region_name": ("string", "string", True), "m2020_01_31": ("double", "double", True),
        "m2020_01_15": ("double", "string", False), "m2020_02_31": (None, "string", True), "metro": (None, "int", True),
    }
    assert found["series_payloads", "body"] == ("string", None, False)
    assert found["survey_payloads", "payload_id"] == ("bigint", "int", False)


def test_repeated_rows_compare_every_column(spark):
    nan = float("nan")
    rows = [(1, "a", nan), (1, "a", nan), (1, "b", nan), (2, None, None), (2, None, None), (3, "a", 1.0), (None, "x", 0.0), (None, "x", -0.0), (None, "y", 0.0)]
    table = spark.createDataFrame(rows, "id long, name string, value double")
    assert {tuple(r) for r in repeated_rows(table, "id").collect()} == {(1, 3, 2), (2, 2, 1), (None, 3, 2)}
    assert repeated_rows(table.limit(0), "id").count() == 0


def _verdict(body: str) -> str | None:
    """What a strict JSON parser says of a series response."""

    def reject(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject)
    except ValueError:
        return "body"
    if not isinstance(document, dict):
        return "body"
    listed = document.get("observations", [])
    if not isinstance(listed, list):
        return "shape"
    for item in listed:
        if not isinstance(item, dict) or not isinstance(item.get("date"), str) or not isinstance(item.get("value", 0), str | None):
            return "shape"
    for item in listed:
        try:
            dt.date.fromisoformat(item["date"] if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", item["date"]) else "")
        except ValueError:
            return "date"
    return None


def test_damaged_series_responses_agree_with_a_strict_parser(spark):
    # Deliberately corrupted copies of made-up responses: characters lost, added or changed.
    rng = random.Random(1)
    whole = [
        '{"a": 1.5, "observations": [{"real":"x","date":"2020-01-01","value":"1.5"},{"date":"2020-02-01","value":null}], "b": [1]}',
        '{"observations": []}', '{"x": true}',
    ]
    bodies = [*whole, '{"observations": [{"date":"2020-01-01","value":null]}']
    for _ in range(3000):
        body = list(rng.choice(whole))
        for _ in range(rng.choice((1, 1, 2))):
            at = rng.randrange(len(body))
            body[at : at + rng.randrange(2)] = rng.choice(["", *'{}[]",:0 n.-\\1'])
        bodies.append("".join(body))
    rows = [(i, "s", None, 200, body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "payload_id long, series_id string, landed_at timestamp, http_status int, body string")
    found = {r.payload_id: r.reason for r in series.check_payloads(table.repartition(8)).select("payload_id", "reason").collect()}
    assert [(found[i], body) for i, body in enumerate(bodies) if found[i] != _verdict(body)] == []
