"""Series response decoding against a plain-Python decoder of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import duckdb
import pytest

from hearth.plans import series as series_plans
from hearth.sources import series as decode

SCHEMA = "payload_id bigint, series_id string, landed_at timestamp, http_status int, body string"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up API responses for the test, including malformed ones.
BODIES = [
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": "1.5"}, {"date": "2020-02-01", "value": "."}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": 3}]})),
    (200, json.dumps({"observations": []})),
    (200, json.dumps({"other": 1})),
    (200, json.dumps([1, 2])),
    (200, "<html>rate limited</html>"),
    (200, None),
    (500, json.dumps({"observations": [{"date": "2020-01-01", "value": "1"}]})),
    (None, json.dumps({"observations": []})),
    (200, json.dumps({"observations": [{"date": "2020-13-01", "value": "1"}]})),
    (200, json.dumps({"observations": [{"date": "2020-1-01", "value": "1"}]})),
    (200, json.dumps({"observations": [{"value": "1"}]})),
    (200, json.dumps({"observations": [5]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": "1"}, {"date": "2020-01-01", "value": "2"}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": "1"}, {"date": "2020-01-01", "value": "1"}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": None}, {"date": "2020-03-01", "value": "1e3"}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": " 7"}, {"date": "2020-02-01", "value": "-2"}]})),
    (200, json.dumps({"observations": {"date": "2020-01-01"}})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": "1"}, {"date": "2020-02-01"}]})),
    (200, json.dumps({"observations": None})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": {"v": "1"}}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": "4", "realtime_start": "2024-01-01", "n": 3}]})),
    (200, json.dumps({"observations": [{"date": 20200101, "value": "1", "x": {"date": "2020-01-01"}}]})),
    (200, json.dumps({"observations": [None, {"date": "2020-01-01", "value": "1"}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01", "value": "1\n"}]})),
    (200, json.dumps({"observations": [{"date": "2020-01-01\n", "value": "1"}]})),
    (200, '{"observations": []} <html>cut'),
    (200, '{"observations": []}]'),
    (200, '{"observations": []}, {"observations": []}'),
    (200, '{"observations": []}], "more": [{}'),
    (200, '{"observations": [{"date": "2020-01-01", "value": "1"'),
    (200, ""),
    (200, "null"),
    (200, ' {"observations": [{"date": "2020-01-01", "date": "2020-01-02", "value": "1", "value": "2"}]} '),
    (200, json.dumps({"units": "lin", "observations": [{"date": "2021-02-29", "value": "1"}]})),
]

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")


def _valid_date(text: str) -> bool:
    if not DATE.match(text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def expected(status, body):
    """(reason, observations) by the decoding rules, written out directly."""
    if status != 200:
        return "status", None
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "body", None
    if "observations" not in doc:
        return None, []
    obs = doc["observations"]
    if not isinstance(obs, list) or not all(
        isinstance(o, dict)
        and isinstance(o.get("date"), str)
        and "value" in o
        and (o["value"] is None or isinstance(o["value"], str))
        for o in obs
    ):
        return "shape", None
    if not all(_valid_date(o["date"]) for o in obs):
        return "date", None
    rows = [
        (dt.date.fromisoformat(o["date"]), float(o["value"]) if o.get("value") and NUMBER.match(o["value"]) else None)
        for o in obs
    ]
    if len({d for d, _ in rows}) < len(set(rows)):
        return "conflict", rows
    return None, rows


def _payloads(spark):
    rows = [(i, f"S{i % 3}", T0 + dt.timedelta(hours=i), s, b) for i, (s, b) in enumerate(BODIES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_reasons_match_rules(spark):
    got = {r.payload_id: r.reason for r in decode.rejects(decode.check_payloads(_payloads(spark))).collect()}
    for i, (status, body) in enumerate(BODIES):
        reason, _ = expected(status, body)
        assert got.get(i) == reason, (i, body, got.get(i), reason)


def test_decoded_rows_match_rules(spark):
    checked = decode.check_payloads(_payloads(spark))
    key = lambda t: (t[0], t[1], t[2] is not None, t[2] or 0)
    got = sorted(((r.payload_id, r.date, r.value) for r in decode.decoded_rows(checked).collect()), key=key)
    want = []
    for i, (status, body) in enumerate(BODIES):
        reason, rows = expected(status, body)
        if reason in (None, "conflict"):
            want += [(i, d, v) for d, v in rows]
    assert got == sorted(want, key=key)


def test_kept_rows_skip_conflicting_payloads(spark):
    checked = decode.check_payloads(_payloads(spark))
    kept_ids = {r.payload_id for r in decode.kept_rows(checked).collect()}
    for i, (status, body) in enumerate(BODIES):
        reason, rows = expected(status, body)
        assert (i in kept_ids) == (reason is None and bool(rows)), i


def _rounded(rows):
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


def _naive(rows):
    return [tuple(x.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(x, dt.datetime) and x.tzinfo else x for x in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_series_jobs_match_reference_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW series_payloads AS SELECT * FROM read_parquet('{folder}/series_payloads.parquet')")
    payloads = spark.read.parquet(f"{folder}/series_payloads.parquet")
    upserted = series_plans.ingest_frame(payloads)
    jobs = [
        (series_plans.decoded_frame(payloads), series_plans.DECODED_SERIES_SQL),
        (decode.rejects(decode.check_payloads(payloads)), series_plans.SERIES_REJECTS_SQL),
        (upserted, series_plans.UPSERTED_SERIES_SQL),
        (series_plans.series_yearly_means_frame(upserted), series_plans.SERIES_YEARLY_MEANS_SQL),
    ]
    for df, sql in jobs:
        assert _rounded(df.collect()) == _rounded(_naive(con.execute(sql).fetchall()))


def test_conflicts_in_long_lists_are_found(spark):
    # 32,000 observations: comparing all pairs would take minutes.
    rows = "transform(sequence(0, 31999), i -> named_struct('date', date_add(DATE '1900-01-01', i), 'value', cast(i AS double)))"
    again = "array(named_struct('date', DATE '1950-01-01', 'value', {}))"
    lists = spark.range(1).selectExpr(
        f"{rows} AS plain",
        f"concat({rows}, slice({rows}, 5, 9)) AS repeated",
        f"concat({rows}, {again.format('1.5D')}) AS revised",
        f"concat({rows}, {again.format('cast(null AS double)')}) AS blanked",
    )
    found = lists.select(*[decode.has_conflict(lists[c]).alias(c) for c in lists.columns]).first()
    assert tuple(found) == (False, False, True, True)


def test_very_long_bodies_are_read_whole(spark):
    # A made-up response of 140 MB, longer than a single variant may be.
    note = "repeat('x', 1000000)"
    series = f"""concat('{{"observations": [', repeat(concat('{{"date": "2020-01-01", "value": "1", "note": "', {note}, '"}},'), 140),
        '{{"date": "2020-02-01", "value": "2"}}]}}')"""
    row = spark.range(1).selectExpr(
        "id AS payload_id", "'S' AS series_id", "current_timestamp() AS landed_at", "200 AS http_status", f"{series} AS body"
    )
    checked = decode.check_payloads(row).selectExpr("reason", "conflict", "size(kept)").first()
    assert tuple(checked) == (None, False, 141)
