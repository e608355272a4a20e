"""Acquisition: what is stored, and that one source's failure doesn't stop the others."""

from __future__ import annotations

import datetime as dt

from hearth.plans.acquire import acquire_all
from hearth.sources.store import TableStore


def test_series_bodies_are_checked_once_and_other_sources_may_fail(spark, tmp_path, store_root):
    # Made-up responses: one good, one with two values for a date, one with a bad status.
    value = '{"date": "2020-01-01", "value": "%s"}'
    bodies = [(200, value % 1), (200, f"{value % 1}, {value % 2}"), (500, value % 3)]
    landed_at = dt.datetime(2024, 1, 1)
    rows = [(i, "HOUST", landed_at, status, f'{{"observations": [{body}]}}') for i, (status, body) in enumerate(bodies)]
    schema = "payload_id bigint, series_id string, landed_at timestamp, http_status int, body string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in" / "series_payloads.parquet"))
    report = {tuple(r) for r in acquire_all(spark, str(tmp_path / "in"), store_root).collect()}
    assert report == {("series", "ok", 1, 2), ("survey", "failed", None, 0), ("index", "failed", None, 0)}
    checks = spark.read.parquet(TableStore(spark, store_root).current("series_payload_checks"))
    assert checks.where("kept IS NOT NULL").count() == 1 and checks.count() == 3
