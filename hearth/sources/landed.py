"""Readers for the landed tables: one Parquet table per source in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERIES_PAYLOADS = "series_payloads"
SERIES_ARCHIVE = "series_archive"
SURVEY_PAYLOADS = "survey_payloads"
HOME_VALUE_WIDE = "home_value_wide"
STATE_CODES = "state_codes"
SERIES_CATALOG = "series_catalog"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan landed table ``name`` under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_spread(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a table whose rows take long to decode.

    A scan has no more tasks than the files have row groups. Where a few large ones
    would leave cores idle, set ``hearth.scan.partitions`` in the session: the rows
    are then dealt to that many tasks first.
    """
    df = read_table(spark, source_dir, name)
    partitions = spark.conf.get("hearth.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def series_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_spread(spark, source_dir, SERIES_PAYLOADS)


def series_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_spread(spark, source_dir, SERIES_ARCHIVE)


def survey_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_spread(spark, source_dir, SURVEY_PAYLOADS)


def home_value_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_spread(spark, source_dir, HOME_VALUE_WIDE)


def state_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STATE_CODES)


def series_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SERIES_CATALOG)
