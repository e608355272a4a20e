"""Index jobs: reshape, clean, average, check and preview the wide monthly index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.housing import DEFAULT_START, PREVIEW_ROWS
from hearth.operators import index as ops
from hearth.schemas import INDEX_CODE_COLUMNS, INDEX_ID_COLUMNS, INDEX_LONG_SCHEMA
from hearth.sources import index as wide_index
from hearth.sources import index_csv
from hearth.sources import landed
from hearth.sources.store import TableStore, read_csv
from hearth.plans.survey import preview_order


# Reference SQL (DuckDB) for ``index_yearly_means`` over the landed wide table:
# unpivot the month columns, drop empty and NaN cells and months before the
# default start, collapse exact copies, then average per name and year.
INDEX_YEARLY_MEANS_SQL = """
WITH long AS (
    SELECT region_id, region_name, state_name, size_rank, region_type,
           CAST(try_strptime(substr(month, 2), '%Y_%m_%d') AS DATE) AS date, zhvi
    FROM (UNPIVOT home_value_wide ON COLUMNS('^m[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME month VALUE zhvi)
), clean AS (
    SELECT DISTINCT * FROM long
    WHERE zhvi IS NOT NULL AND NOT isnan(zhvi) AND date >= DATE '2000-01-01'
)
SELECT region_name, CAST(year(date) AS INTEGER) AS year, avg(zhvi) AS zhvi
FROM clean
WHERE region_name IS NOT NULL
GROUP BY region_name, year(date)
"""


def reshape_frame(wide: DataFrame, start: str | None = DEFAULT_START, end: str | None = None) -> DataFrame:
    return wide_index.reshape(wide, start, end, INDEX_ID_COLUMNS).select(
        "region_id", "region_name", "state_name", "size_rank", "region_type", "date", "zhvi"
    )


def packed_frame(
    wide: DataFrame, start: str | None = DEFAULT_START, end: str | None = None, key: str = "region_id"
) -> DataFrame:
    """The index with each row's months in lists, each ``key`` in one partition."""
    return wide_index.pack(wide, start, end, INDEX_ID_COLUMNS).repartition(key)


def clean_frame(
    wide: DataFrame, start: str | None = DEFAULT_START, end: str | None = None, key: str = "region_id"
) -> DataFrame:
    """The clean long index, each ``key`` in one partition.

    The wide rows are shuffled, before each becomes some 300 long ones; repeats are
    then found, and values averaged by ``key``, where the rows already are.
    """
    return ops.clean(packed_frame(wide, start, end, key)).select(*INDEX_LONG_SCHEMA.fieldNames())


def named_frame(wide: DataFrame, start: str | None = DEFAULT_START, end: str | None = None) -> DataFrame:
    """The clean long index of regions that have a name, each name in one partition."""
    return clean_frame(wide.where(F.col("region_name").isNotNull()), start, end, "region_name")


def yearly_frame(wide: DataFrame, start: str | None = DEFAULT_START, end: str | None = None) -> DataFrame:
    return ops.yearly_means(named_frame(wide, start, end)).select("region_name", "year", "zhvi")


def reshape_index(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, root: str | None = None
) -> DataFrame:
    """Stage the long index (one row per region row and month from ``start``), ordered.

    Writes ``index_long``. Columns: region_id, region_name, state_name,
    size_rank, region_type, date, zhvi.
    """
    store = TableStore(spark, root)
    long = reshape_frame(landed.home_value_wide(spark, source_dir), start)
    path = store.write_parquet(long, "index_long")
    return spark.read.schema(INDEX_LONG_SCHEMA).parquet(path).orderBy(
        F.col("region_name").asc_nulls_last(), "date"
    )


def ingest_index_csv(
    spark: SparkSession, csv_path: str, start: str = DEFAULT_START, root: str | None = None
) -> DataFrame:
    """Stage the long index from published CSV files, each read by its own header.

    Writes ``index_long`` and returns it: the columns of ``reshape_index``, one row per
    line and month from ``start`` that the line's file has.
    """
    long = spark.createDataFrame([], INDEX_LONG_SCHEMA)
    for table in index_csv.long_tables(spark, csv_path, dt.date.fromisoformat(start)):
        long = long.unionByName(table)
    path = TableStore(spark, root).write_parquet(long, "index_long")
    return spark.read.schema(INDEX_LONG_SCHEMA).parquet(path)


def clean_index(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """The long index without empty cells and without exact repeats."""
    return clean_frame(landed.home_value_wide(spark, source_dir), start)


def index_yearly_means(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Mean index value per exact region name and calendar year. Columns: region_name, year, zhvi."""
    return yearly_frame(landed.home_value_wide(spark, source_dir), start)


# Reference SQL (DuckDB) for ``index_key_check``: count copies of each whole
# wide row (grouping treats nulls as equal and NaN as equal), then per region id
# the rows and distinct rows, keeping ids landed more than once.
INDEX_KEY_CHECK_SQL = """
WITH copies AS (
    SELECT *, count(*) AS copies FROM home_value_wide GROUP BY ALL
)
SELECT region_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM copies
GROUP BY region_id
HAVING sum(copies) > 1
"""


def index_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region ids landed in more than one row: how many rows and how many distinct ones.

    Columns: region_id, rows, distinct_rows. Rows are compared on every column,
    nulls equal to nulls and NaN to NaN.
    """
    return ops.repeated_rows(landed.home_value_wide(spark, source_dir), "region_id")


def index_preview(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, root: str | None = None
) -> DataFrame:
    """Write the first 100 long index rows by name and date as CSV with a header; return them."""
    store = TableStore(spark, root)
    long = reshape_frame(landed.home_value_wide(spark, source_dir), start)
    order = preview_order(long.columns, ["region_name", "date"])
    head = long.orderBy(*order).limit(PREVIEW_ROWS)
    path = store.write_csv(head.coalesce(1), "index_preview")
    return read_csv(spark, path, INDEX_LONG_SCHEMA).orderBy(*order)


def approx_regions_per_year(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct region ids with a value, per calendar year (HyperLogLog++).

    Exact repeats do not change which ids have a row in a year, so the estimate
    runs on the long rows with a value, skipping the deduplication shuffle.
    """
    long = reshape_frame(landed.home_value_wide(spark, source_dir), start).where(F.col("zhvi").isNotNull())
    return long.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.approx_count_distinct("region_id", rsd).cast("double").alias("regions")
    )


def code_frame(wide: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """Clean long index keeping state and area codes, for code-keyed joins."""
    ids = INDEX_ID_COLUMNS + INDEX_CODE_COLUMNS
    return ops.clean(wide_index.pack(wide, start, None, ids).repartition("region_id"))


def region_downturns(spark: SparkSession, source_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Each region's deepest fall in home values, with its peak, trough and recovery.

    Columns: region_name, peak_date, peak_value, trough_date, trough_value, fall_pct,
    recovered_date (null while the value stays below the peak). Regions that never
    fall are left out.
    """
    named = landed.home_value_wide(spark, source_dir).where(F.col("region_name").isNotNull())
    return ops.downturns_of_packed(packed_frame(named, start, key="region_name"))
