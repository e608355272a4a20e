"""The panel against its reference SQL, built from the landed tables on every scale."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from hearth.housing import NATIONAL_SERIES
from hearth.operators import panel as panel_ops
from hearth.plans import panel as panel_plans
from hearth.schemas import PANEL_COLUMNS, names

LANDED = ["series_payloads", "survey_payloads", "home_value_wide", "state_codes"]


def _rounded(rows):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows)


def _views(folder: str):
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_panel_matches_reference_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = _rounded(panel_plans.panel_frame(spark, folder).collect())
    want = _rounded(_views(folder).execute(panel_plans.BUILD_PANEL_SQL).fetchall())
    assert got == want and sum(got.values()) > 0


def test_stored_panel_reads_back_whole(spark, small_dir, store_root):
    stored = panel_plans.build_panel(spark, small_dir, root=store_root)
    assert _rounded(stored.collect()) == _rounded(panel_plans.panel_frame(spark, small_dir).collect())
    assert stored.schema == panel_plans.PANEL_SCHEMA


def test_yearly_means_are_not_broadcast(spark):
    # Small tables, which the planner would broadcast if it were asked to choose.
    years = spark.range(2010, 2012).selectExpr("CAST(id AS INT) AS year", "CAST(id AS STRING) AS name")
    numbers = [f"1L AS {name}" for name in names(PANEL_COLUMNS) if name.startswith(("median", "total", "owner", "renter"))]
    texts = ["name AS state_name", "name AS state_fips", "name AS area_code", "'area' AS geo_level"]
    survey = years.selectExpr("year", *texts, *numbers, "0.5D AS homeownership_rate", "1D AS price_to_income_ratio")
    index = years.selectExpr("year", "name AS region_name", "name AS state_code_fips", "name AS area_code", "2D AS zhvi")
    national = years.selectExpr("year", *[f"3D AS {name}" for name in NATIONAL_SERIES])
    for join in (panel_ops.join_panel, panel_ops.join_panel_by_code):
        panel = join(index, survey, national)
        plan = panel._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastExchange") == 1
        assert sorted((r.region_name, r.zhvi, r.MSPUS) for r in panel.collect()) == [("2010", 2.0, 3.0), ("2011", 2.0, 3.0)]


def test_panel_questions_match_reference_sql(spark, data_root):
    from hearth.plans import analytics

    folder = f"{data_root}/sf0.01"
    con = _views(folder)
    jobs = [
        (panel_plans.region_list, panel_plans.REGION_LIST_SQL),
        (panel_plans.panel_years, panel_plans.PANEL_YEARS_SQL),
        (analytics.year_summary, analytics.YEAR_SUMMARY_SQL),
        (analytics.national_trend, analytics.NATIONAL_TREND_SQL),
    ]
    for job, sql in jobs:
        got = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in job(spark, folder).collect()]
        want = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in con.execute(sql).fetchall()]
        assert got == want, job.__name__
