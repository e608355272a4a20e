"""Acquisition entry point: stage all three sources and report one status row per source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hearth.housing import DEFAULT_START
from hearth.plans import index as index_plans
from hearth.plans import series as series_plans
from hearth.schemas import INDEX_LONG_SCHEMA, SERIES_LONG_SCHEMA, SURVEY_SCHEMA
from hearth.sources import landed
from hearth.sources import series as series_decode
from hearth.sources import survey as survey_decode
from hearth.sources.store import TableStore

log = logging.getLogger(__name__)

STATUS_SCHEMA = "source string, status string, rows bigint, rejected bigint"


def _stage_series(spark: SparkSession, source_dir: str, store: TableStore, start: str) -> tuple[int, int]:
    # Parsing the bodies takes longest by far, so the checked payloads are stored and read from there.
    judged = series_decode.check_payloads(landed.series_payloads(spark, source_dir)).drop("observations")
    checked = spark.read.parquet(store.write_parquet(judged, "series_payload_checks"))
    rejects_path = store.write_parquet(series_decode.rejects(checked), "series_payload_rejects")
    long_path = store.write_parquet(series_plans.upserted_frame(checked, start), "series_long")
    long = spark.read.schema(SERIES_LONG_SCHEMA).parquet(long_path)
    store.write_parquet(series_plans.align_frame(long), "series_aligned")
    return long.count(), spark.read.parquet(rejects_path).count()


def _stage_survey(spark: SparkSession, source_dir: str, store: TableStore) -> tuple[int, int]:
    checked = survey_decode.check_payloads(landed.survey_payloads(spark, source_dir))
    rejects_path = store.write_parquet(survey_decode.rejects(checked), "survey_payload_rejects")
    path = store.write_parquet(survey_decode.survey_rows(checked), "survey")
    return spark.read.schema(SURVEY_SCHEMA).parquet(path).count(), spark.read.parquet(rejects_path).count()


def _stage_index(spark: SparkSession, source_dir: str, store: TableStore, start: str) -> tuple[int, int]:
    wide = landed.home_value_wide(spark, source_dir)
    store.write_parquet(wide, "index_wide_raw")
    path = store.write_parquet(index_plans.reshape_frame(wide, start), "index_long")
    return spark.read.schema(INDEX_LONG_SCHEMA).parquet(path).count(), 0


def acquire_all(spark: SparkSession, source_dir: str, root: str | None = None, start: str = DEFAULT_START) -> DataFrame:
    """Stage series (long and aligned), survey and index; one status row per source.

    A source whose input cannot be read or whose tables cannot be written is
    reported as 'failed' with null rows; the other sources still run.
    Columns: source, status, rows, rejected.
    """
    store = TableStore(spark, root)
    steps = [
        ("series", lambda: _stage_series(spark, source_dir, store, start)),
        ("survey", lambda: _stage_survey(spark, source_dir, store)),
        ("index", lambda: _stage_index(spark, source_dir, store, start)),
    ]
    report = []
    for source, step in steps:
        try:
            rows, rejected = step()
            report.append((source, "ok", rows, rejected))
        except Exception as exc:  # a failed source must not stop the others
            log.warning("staging %s failed: %s", source, exc)
            report.append((source, "failed", None, 0))
    return spark.createDataFrame(report, STATUS_SCHEMA)
