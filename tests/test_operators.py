"""Operators on small built tables: upsert order independence, cleaning, pivots, reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from hearth.operators import series as series_ops
from hearth.operators.clean import distinct_rows, require
from hearth.plans import index as index_plans

ROWS_SCHEMA = "payload_id bigint, series_id string, landed_at timestamp, date date, value double"


def _landings():
    t = dt.datetime(2024, 1, 1)
    d = dt.date(2020, 1, 1)
    return [
        (1, "A", t, d, 1.0),
        (2, "A", t + dt.timedelta(days=1), d, 2.0),
        (3, "A", t + dt.timedelta(days=1), d, None),  # same landing time, larger id wins
        (4, "A", t, dt.date(2020, 2, 1), 5.0),
        (5, "B", t, d, 7.0),
        (5, "B", t, d, 7.0),  # the same payload landed twice
    ]


def test_latest_values_ignore_arrival_order(spark):
    want = {("A", dt.date(2020, 1, 1)): (None, 3), ("A", dt.date(2020, 2, 1)): (5.0, 4), ("B", dt.date(2020, 1, 1)): (7.0, 5)}
    rng = random.Random(7)
    for _ in range(3):
        rows = _landings()
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, ROWS_SCHEMA).repartition(3)
        got = {(r.series_id, r.date): (r.value, r.payload_id) for r in series_ops.latest_values(df).collect()}
        assert got == want


def test_distinct_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (None, None), (None, None)], "a int, b string")
    assert sorted(distinct_rows(df).collect(), key=str) == sorted(
        spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string").collect(), key=str
    )
    assert require(df, ["a", "b"]).count() == 1


def test_align_pivots_one_row_per_date(spark):
    long = spark.createDataFrame(
        [("MSPUS", dt.date(2020, 1, 1), 1.0), ("HOUST", dt.date(2020, 1, 1), 2.0), ("HOUST", dt.date(2020, 2, 1), 3.0), ("XYZ", dt.date(2020, 3, 1), 9.0)],
        "series_id string, date date, value double",
    )
    rows = {r.date: r for r in series_ops.align(long).collect()}
    assert set(rows) == {dt.date(2020, 1, 1), dt.date(2020, 2, 1)}
    assert rows[dt.date(2020, 1, 1)].MSPUS == 1.0 and rows[dt.date(2020, 2, 1)].MSPUS is None


def _landed(data_root: str, scale: str) -> str:
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_index_yearly_means_match_reference_sql(spark, data_root, scale):
    folder = _landed(data_root, scale)
    got = {(r.region_name, r.year): r.zhvi for r in index_plans.index_yearly_means(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW home_value_wide AS SELECT * FROM read_parquet('{folder}/home_value_wide.parquet')")
    want = {(n, y): z for n, y, z in con.execute(index_plans.INDEX_YEARLY_MEANS_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_state_series_yearly_is_yearly_means_of_state_series(spark, small_dir):
    import pyarrow.parquet as pq

    from hearth.plans import series as series_plans

    catalog = pq.read_table(f"{small_dir}/series_catalog.parquet").to_pylist()
    state = {}
    for c in catalog:
        if c["geo_level"] == "state" and c["geo_fips"] is not None:
            entry = (c["geo_fips"], c["title"], c["units"])
            state[c["series_id"]] = min(state.get(c["series_id"], entry), entry, key=lambda e: tuple((x is not None, x or "") for x in e))
    want = sorted(
        (state[r.series_id][0], r.series_id, r.year, r.mean_value, r.observations)
        for r in series_plans.series_yearly_means(spark, small_dir).collect()
        if r.series_id in state
    )
    got = sorted(
        (r.state_fips, r.series_id, r.year, r.mean_value, r.observations)
        for r in series_plans.state_series_yearly(spark, small_dir).collect()
    )
    assert got == want and len(got) > 0


def test_region_yearly_change_against_direct_computation(spark):
    from hearth.plans.analytics import region_yearly_change_of

    # Made-up panel rows: a repeated region-year, a gap year, a zero value and a null name.
    rows = [
        ("A", 2018, 100.0, 4.0),
        ("A", 2019, 110.0, 4.4),
        ("A", 2019, 130.0, 4.6),
        ("A", 2021, 90.0, None),
        ("B", 2020, 0.0, 3.0),
        ("B", 2021, 50.0, 3.5),
        (None, 2020, 1.0, 1.0),
    ]
    panel = spark.createDataFrame(rows, "region_name string, year int, zhvi double, price_to_income_ratio double")
    got = {(r.region_name, r.year): tuple(r)[2:] for r in region_yearly_change_of(panel).collect()}
    assert got[("A", 2018)] == (100.0, 4.0, None, None, None)
    z, ratio, prev, pct, change = got[("A", 2019)]
    assert (z, prev) == (120.0, 2018) and abs(ratio - 4.5) < 1e-12 and abs(pct - 20.0) < 1e-9 and abs(change - 0.5) < 1e-12
    assert got[("A", 2021)][2:4] == (2019, (90.0 / 120.0 - 1) * 100)
    assert got[("A", 2021)][4] is None
    assert got[("B", 2021)][3] is None  # no change from a zero value
    assert len(got) == 5


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_index_key_check_matches_reference_sql(spark, data_root, scale):
    folder = _landed(data_root, scale)
    got = sorted(tuple(r) for r in index_plans.index_key_check(spark, folder).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW home_value_wide AS SELECT * FROM read_parquet('{folder}/home_value_wide.parquet')")
    want = sorted(con.execute(index_plans.INDEX_KEY_CHECK_SQL).fetchall())
    assert got == want and len(got) > 0


def test_downturns_by_hand(spark):
    from hearth.operators.index import downturns

    month = lambda m: dt.date(2020 + m // 12, m % 12 + 1, 1)
    values = {
        "recovers": [100, 100, 50, 80, 100, 120],
        "stays low": [100, 90, 200, 150, 100, 100, 199],  # two equal troughs: the first counts
        "only rises": [1, 2, 2, 3],
        "deeper later": [100, 90, 110, 55, None, 60],
    }
    rows = [(name, month(i), v if v is None else float(v)) for name, own in values.items() for i, v in enumerate(own)]
    rows += [("averaged", month(0), 10.0), ("averaged", month(0), 30.0), ("averaged", month(1), 15.0), ("averaged", month(2), 0.0)]
    rows += [(None, month(0), 9.0), (None, month(1), 1.0)]
    found = {r[0]: tuple(r)[1:] for r in downturns(spark.createDataFrame(rows, "region_name string, date date, zhvi double")).collect()}
    assert found == {
        "recovers": (month(1), 100.0, month(2), 50.0, 50.0, month(4)),
        "stays low": (month(2), 200.0, month(4), 100.0, 50.0, None),
        "deeper later": (month(2), 110.0, month(3), 55.0, 50.0, None),
        "averaged": (month(0), 20.0, month(1), 15.0, 25.0, None),
    }


def _wide_index(spark):
    """Made-up regions: one in a single row, one in three (two alike), two that share a name."""
    rows = [(1, "Alone", 9.0, 5.0, None, 7.0), (2, "Landed again", 4.0, 3.0, 2.0, 5.0), (2, "Landed again", 4.0, 3.0, 2.0, 5.0),
            (2, "Landed again", 4.0, 1.0, None, float("nan")), (3, "Shared", 8.0, 2.0, 6.0, 9.0), (4, "Shared", 2.0, 2.0, 0.0, -1.0)]
    months = "m2020_01_31 double, m2020_02_29 double, m2020_03_31 double, m2021_01_31 double"
    return spark.createDataFrame(rows, f"region_id bigint, region_name string, {months}")


def test_only_regions_in_several_rows_are_compared_by_month(spark):
    from hearth.operators import index as ops
    from hearth.sources.index import pack

    packed = pack(_wide_index(spark))
    parts = ops._distinct_months(packed, ["region_id", "region_name"]).groupBy("region_id").count().collect()
    # Region 2 has four months, two of them with a second value and two that are also empty once.
    assert {r.region_id: r["count"] for r in parts} == {1: 1, 2: 7, 3: 1, 4: 1}
    found = sorted((r.region_id, r.date.isoformat(), r.zhvi) for r in ops.clean(packed).where("region_id <= 2").collect())
    assert found == [
        (1, "2020-01-31", 9.0), (1, "2020-02-29", 5.0), (1, "2021-01-31", 7.0),
        (2, "2020-01-31", 4.0), (2, "2020-02-29", 1.0), (2, "2020-02-29", 3.0), (2, "2020-03-31", 2.0), (2, "2021-01-31", 5.0),
    ]


def test_downturns_of_packed_rows(spark):
    from hearth.operators import index as ops
    from hearth.sources.index import pack

    packed = pack(_wide_index(spark))
    found = {r.region_name: tuple(r)[1:] for r in ops.downturns_of_packed(packed).collect()}
    jan, feb, mar, later = dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2021, 1, 31)
    assert found == {
        "Alone": (jan, 9.0, feb, 5.0, (1 - 5 / 9) * 100, None),
        "Landed again": (jan, 4.0, feb, 2.0, 50.0, later),
        "Shared": (jan, 5.0, feb, 2.0, 60.0, mar),
    }
    assert found == {r.region_name: tuple(r)[1:] for r in ops.downturns(ops.clean(packed)).collect()}


def test_revisions_by_hand(spark):
    day, t = dt.date(2020, 1, 1), lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "A", t(1), day, None), (2, "A", t(2), day, 3.5), (3, "A", t(3), day, None), (5, "A", t(4), day, 5.0),
            (4, "A", t(4), day, 4.0), (4, "A", t(4), day, 4.0), (6, "A", t(6), day, 3.5), (7, "B", t(1), day, 1.0)]
    found = series_ops.revisions(spark.createDataFrame(rows, ROWS_SCHEMA))
    assert sorted((r.series_id, r.revision, r.value, r.payload_id, r.change) for r in found.collect()) == [
        ("A", 0, None, 1, None), ("A", 1, 3.5, 2, None), ("A", 2, 4.0, 4, 0.5), ("A", 3, 5.0, 5, 1.0), ("B", 0, 1.0, 7, None),
    ]


def test_loan_payments_by_hand(spark):
    from hearth.plans.analytics import mortgage_to_income_of

    rows = [("A", 2020, 6.0, 100_000, 12_000), ("B", 2020, 0.0, 36_000, 0), ("C", 2020, -1.0, 1, 1), ("D", 2020, None, 1, 1)]
    schema = "state_name string, year int, MORTGAGE30US double, median_home_value bigint, median_household_income bigint"
    found = {r[0]: tuple(r)[3:] for r in mortgage_to_income_of(spark.createDataFrame(rows, schema)).collect()}
    # 100,000 at 6% over 30 years costs 599.55 a month.
    assert found.pop("A") == pytest.approx((599.5505, 0.5995505), abs=1e-4)
    assert found == {"B": (100.0, None), "C": (None, None), "D": (None, None)}


def test_yearly_means_shuffle_wide_rows_only(spark, small_dir):
    plan = index_plans.index_yearly_means(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panel_and_history_questions_match_reference_sql(spark, data_root, scale):
    from hearth.plans import analytics
    from hearth.plans import series as series_plans

    folder = _landed(data_root, scale)
    con = duckdb.connect()
    for name in ("home_value_wide", "series_payloads", "series_archive", "survey_payloads"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")

    def rows(found):
        plain = lambda x: f"{x:.9g}" if isinstance(x, float) else str(x).removesuffix("+00:00")
        return sorted(tuple(map(plain, r)) for r in found)

    for job, sql in [
        (analytics.rent_to_income_by_year, analytics.RENT_TO_INCOME_SQL),
        (analytics.year_summary, analytics.YEAR_SUMMARY_SQL),
        (series_plans.series_revision_history, series_plans.SERIES_REVISION_HISTORY_SQL),
    ]:
        assert rows(job(spark, folder).collect()) == rows(con.execute(sql).fetchall())


def test_packed_responses_keep_the_latest_values(spark):
    # Made up for the test: (series, response, landing day, {day: value}).
    listed = [
        ("A", 1, 5, [(1, 1.0), (2, None), (2, None)]),
        ("B", 2, 5, [(1, 1.0), (2, 2.0), (3, 3.0)]),
        ("B", 3, 6, [(2, 2.5), (4, 4.0)]),
        ("B", 4, 6, [(4, None)]),
        ("C", 5, 5, [(1, 7.0), (2, 8.0)]),
        (None, 6, 5, [(1, 9.0)]),
    ]
    rows = [
        (name, response, dt.datetime(2020, 1, landed), [dt.date(2020, 2, d) for d, _ in obs], [v for _, v in obs])
        for name, response, landed, obs in listed
    ]
    kind = "series_id string, payload_id long, landed_at timestamp, dates array<date>, values array<double>"
    packed = spark.createDataFrame(rows, kind)
    latest = series_ops.latest_of_packed(packed)
    columns = ["series_id", "date", "value", "payload_id"]
    want = sorted(map(str, series_ops.latest_values(series_ops.unpack(packed)).select(*columns).collect()))
    assert sorted(map(str, series_ops.unpack(latest).select(*columns).collect())) == want and len(want) == 9
    # What has landed once is never taken apart.
    assert latest.where("series_id = 'C'").count() == 1
    again = series_ops.repack(latest)
    assert sorted(map(str, series_ops.unpack(again).select(*columns).collect())) == want
    assert again.count() == again.select("payload_id").distinct().count()
