"""Survey response decoding: header lookup by name, rejects, suppression and ratios."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb
import pytest

from hearth.plans import survey as survey_plans
from hearth.sources import survey as decode

SCHEMA = (
    "payload_id bigint, survey_year int, geo_level string, requested_state string, "
    "landed_at timestamp, http_status int, body string"
)
HEADER = ["NAME", "B19013_001E", "B25077_001E", "B25064_001E", "B25003_001E", "B25003_002E", "B25003_003E", "B01003_001E", "state"]
T0 = dt.datetime(2024, 1, 1)

# Made-up survey responses for the test, including malformed ones.
GOOD = [HEADER, ["Avalon", "50000", "250000", "900", "1000", "655", "345", "2500", "01"]]
REORDERED = [list(reversed(HEADER)), list(reversed(["Brill", "40000", "-666666666", "800", "0", "0", "0", "10", "02"]))]
CASES = [
    (1, 200, GOOD, None),
    (2, 200, REORDERED, None),
    (3, 500, GOOD, "status"),
    (4, 200, "not json", "body"),
    (5, 200, {"NAME": "x"}, "body"),
    (6, 200, [HEADER[:-1], ["a"] * 8], "header"),
    (7, 200, [HEADER + ["NAME"], ["a"] * 10], "header"),
    (8, 200, [HEADER, ["a"] * 3], "ragged"),
    (9, 200, [HEADER, [1] * 9], "body"),
    (10, 200, [HEADER], None),
    (11, 200, json.dumps(GOOD) + " <html>cut", "body"),
    (12, 200, json.dumps(GOOD) + "," + json.dumps(GOOD), "body"),
    (13, 200, "", "body"),
    (14, 200, [], "body"),
    (15, 200, [[]], "header"),
    (16, 200, [HEADER, None], "body"),
    (17, 200, [HEADER, [None] * 9], None),
]


def _payloads(spark):
    rows = [
        (pid, 2020, "state", None, T0, status, body if isinstance(body, str) else json.dumps(body))
        for pid, status, body, _ in CASES
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rejects(spark):
    got = {r.payload_id: r.reason for r in decode.rejects(decode.check_payloads(_payloads(spark))).collect()}
    assert got == {pid: reason for pid, _, _, reason in CASES if reason}


def test_rows_by_header_name(spark):
    rows = {r.state_name: r for r in decode.survey_rows(decode.check_payloads(_payloads(spark))).collect()}
    assert set(rows) == {"Avalon", "Brill", None}
    a = rows["Avalon"]
    assert (a.state_fips, a.year, a.geo_level, a.median_household_income, a.median_home_value) == ("01", 2020, "state", 50000, 250000)
    assert a.homeownership_rate == 65.5
    assert a.price_to_income_ratio == 5.0
    assert a.area_code is None
    b = rows["Brill"]
    # The suppression marker is a missing value; a zero divisor gives no ratio.
    assert b.median_home_value is None and b.price_to_income_ratio is None
    assert b.homeownership_rate is None
    assert b.total_population == 10


def _landed(data_root: str, scale: str) -> str:
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_survey_jobs_match_reference_sql(spark, data_root, scale):
    folder = _landed(data_root, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW survey_payloads AS SELECT * FROM read_parquet('{folder}/survey_payloads.parquet')")
    payloads = spark.read.parquet(f"{folder}/survey_payloads.parquet")
    rows = Counter(tuple(r) for r in survey_plans.ingest_frame(payloads).collect())
    assert rows == Counter(tuple(r) for r in con.execute(survey_plans.SURVEY_ROWS_SQL).fetchall())
    clean = Counter(tuple(r) for r in survey_plans.clean_frame(payloads).collect())
    assert clean == Counter(tuple(r) for r in con.execute(survey_plans.CLEAN_SURVEY_SQL).fetchall())
