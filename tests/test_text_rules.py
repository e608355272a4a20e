"""Text and dates at the edges of the sources' rules, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearth.functions.numeric import strict_bigint, strict_double
from hearth.plans.analytics import event_period_change
from hearth.sources.index import month_date
from hearth.sources.store import TableStore, read_csv


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("1 ",)], "x string")
    found = rows.select(strict_double(F.col("x")), strict_bigint(F.col("x"))).collect()
    assert [tuple(r) for r in found] == [(1.0, 1), (None, None), (None, None)]


def test_month_columns_are_month_ends():
    assert month_date("m2020_02_29") == dt.date(2020, 2, 29)
    assert month_date("m2020_01_15") is None
    assert month_date("m2021_02_29") is None


def test_csv_keeps_every_text(spark, store_root):
    texts = ["Avalon ", " Avalon", "", None, 'say "so", then', "two\nlines", '""', "a\\b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, name string")
    path = TableStore(spark, store_root).write_csv(rows, "names")
    assert dict(read_csv(spark, path, rows.schema).collect()) == dict(enumerate(texts))


def test_event_period_can_run_backward(spark, small_dir):
    forward = event_period_change(spark, small_dir, 2019, 2021).count()
    assert event_period_change(spark, small_dir, 2021, 2019).count() == forward > 0
