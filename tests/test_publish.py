"""Publishing a panel: latest survey revisions, quarantine, and what stays when nothing passes."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from hearth.housing import SUPPRESSED, SURVEY_REQUIRED_FIELDS
from hearth.operators.quality import panel_faults
from hearth.operators.survey import latest_responses
from hearth.plans import publish


def _body(rows: list[tuple[str, str, str]]) -> str:
    """A survey response listing (name, income, home value); all other measures are 10."""
    cells = [[name, income, value, *["10"] * 5, "01"] for name, income, value in rows]
    return json.dumps([SURVEY_REQUIRED_FIELDS, *cells])


def _land(spark, folder: str, surveys: list[tuple[int, int, str]], regions: list[tuple[int, str | None, float | None]]) -> str:
    """Hand-written tables: survey responses (payload_id, day landed, body) and index regions."""
    landed = [(i, 2020, "state", None, dt.datetime(2021, 1, day), 200, body) for i, day, body in surveys]
    kind = "payload_id long, survey_year int, geo_level string, requested_state string, landed_at timestamp, http_status int, body string"
    spark.createDataFrame(landed, kind).write.parquet(f"{folder}/survey_payloads.parquet")
    kind = "region_id long, region_name string, state_name string, size_rank long, region_type string, m2020_01_31 double"
    spark.createDataFrame([(i, n, None, 1, "state", v) for i, n, v in regions], kind).write.parquet(f"{folder}/home_value_wide.parquet")
    kind = "payload_id long, series_id string, landed_at timestamp, http_status int, body string"
    spark.createDataFrame([], kind).write.parquet(f"{folder}/series_payloads.parquet")
    return folder


def test_latest_revisions_win_and_bad_rows_are_set_aside(spark, tmp_path, store_root):
    first = _body([("A", "100", "500"), ("B", "100", "500"), ("C", "100", "500"), ("D", "100", "500"), ("E", "100", "0")])
    second = _body([("A", "200", "500"), ("B", str(SUPPRESSED), "500"), ("C", "100", "600"), ("C", "100", "700")])
    late = _body([("A", "250", "500")])
    source = _land(
        spark, str(tmp_path / "in"), [(9, 1, first), (3, 2, second), (4, 2, late)],
        [(1, "A", 5.0), (2, "B", 5.0), (3, "C", 5.0), (4, "D", -5.0), (5, "E", 5.0), (6, None, 5.0)],
    )
    found = publish.publish_panel(spark, source, store_root).collect()
    # B is revised to a suppressed income, so it has no panel row any more.
    assert [(r.region_name, r.year, r.median_household_income, r.price_to_income_ratio) for r in found] == [("A", 2020, 250, 2.0)]
    aside = Counter((r.region_name, tuple(r.faults)) for r in publish.quarantined_rows(spark, store_root).collect())
    assert aside == {
        ("C", ("repeated key",)): 2, ("D", ("nonpositive zhvi",)): 1, ("E", ("nonpositive price_to_income_ratio",)): 1,
    }

    worse = _land(spark, str(tmp_path / "worse"), [(1, 1, first)], [(4, "D", -5.0)])
    assert publish.publish_panel(spark, worse, store_root).collect() == found
    assert [r.region_name for r in publish.quarantined_rows(spark, store_root).collect()] == ["D"]


def test_nothing_published_yet(spark, tmp_path, store_root):
    with pytest.raises(FileNotFoundError):
        publish.published_panel(spark, store_root)
    source = _land(spark, str(tmp_path / "in"), [], [])
    assert publish.publish_panel(spark, source, store_root).count() == publish.quarantined_rows(spark, store_root).count() == 0


def test_every_row_goes_to_one_side(spark, small_dir, store_root):
    published = publish.publish_panel(spark, small_dir, store_root)
    aside = publish.quarantined_rows(spark, store_root)
    both = published.unionByName(aside.drop("faults"))
    joined = publish.revised_panel(spark, small_dir)
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, joined.collect()))
    assert published.groupBy("region_name", "year").count().where("count > 1").isEmpty()


def test_faults_of_odd_values(spark):
    rows = [("a", 1, None, None, None), ("b", 1, 0.0, 1.0, SUPPRESSED), (None, 1, 1.0, 1.0, 1), (None, 1, 1.0, 1.0, 2)]
    table = spark.createDataFrame(rows, "region_name string, year int, zhvi double, price_to_income_ratio double, n long")
    found = {(r.region_name, r.n): r.faults for r in panel_faults(table).collect()}
    key = ["repeated key"]
    assert found == {("a", None): [], ("b", SUPPRESSED): ["nonpositive zhvi", "suppressed value"], (None, 1): key, (None, 2): key}


def test_latest_response_counts_even_with_repeats(spark):
    days = [dt.datetime(2021, 1, d) for d in (1, 2)]
    rows = [("A", None, 2020, days[0], 9, 1), ("A", None, 2020, days[1], 1, 2), ("A", None, 2020, days[1], 1, 3), ("A", "7", 2020, days[0], 9, 4)]
    table = spark.createDataFrame(rows, "state_name string, area_code string, year int, landed_at timestamp, payload_id long, n int")
    table = table.selectExpr("*", "'01' AS state_fips")
    assert sorted(r.n for r in latest_responses(table).collect()) == [2, 3, 4]
