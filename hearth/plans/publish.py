"""Publish a checked panel: one row per region and year, what breaks a rule set aside.

The published panel and the quarantined rows of a run belong together. Both are written
first and then named by one commit, so readers always see two complete tables of one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.housing import DEFAULT_START
from hearth.operators import panel as panel_ops
from hearth.operators import survey as survey_ops
from hearth.operators.quality import panel_faults
from hearth.plans import index as index_plans
from hearth.plans import series as series_plans
from hearth.schemas import PANEL_SCHEMA, SURVEY_SCHEMA
from hearth.sources import landed
from hearth.sources import survey as decode
from hearth.sources.store import CommitLog, TableStore, materialize, read_version

_PUBLISHED, _QUARANTINE = "published_panel", "panel_quarantine"


def revised_panel(spark: SparkSession, source_dir: str, start: str | None = DEFAULT_START) -> DataFrame:
    """The panel as built from each survey region's latest response of every year."""
    checked = decode.check_payloads(landed.survey_payloads(spark, source_dir))
    survey = survey_ops.latest_responses(decode.decoded_rows(checked)).select(*SURVEY_SCHEMA.fieldNames())
    index_yearly = index_plans.yearly_frame(landed.home_value_wide(spark, source_dir), start)
    national = series_plans.national_frame(landed.series_payloads(spark, source_dir), start)
    return panel_ops.join_panel(index_yearly, survey_ops.clean(survey), national)


def publish_panel(
    spark: SparkSession, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START
) -> DataFrame:
    """Publish the rows that keep every rule, quarantine the others, and return what is published.

    A survey response that landed again replaces the earlier one region by region. Every
    joined row goes to one side: to the quarantine with its ``faults`` if it shares its
    region and year with another row, if its home value or price-to-income ratio isn't
    positive, or if it holds the marker of a suppressed value. Where no row passes, the
    panel published before stays, and only the quarantine is replaced.
    """
    store = TableStore(spark, root)
    log = CommitLog(spark, f"{store.root}/panel_publications")
    judged = materialize(spark, revised_panel(spark, source_dir, start).transform(panel_faults))
    quarantine = store.write_parquet(judged.where("size(faults) > 0"), _QUARANTINE)
    passed = judged.where("size(faults) = 0").drop("faults").hint("rebalance", "year")
    published = None if passed.isEmpty() else store.write_parquet(passed, _PUBLISHED, partition_by=["year"])
    while True:
        number, last = log.latest() or (-1, {_PUBLISHED: None})
        try:
            log.commit(number + 1, {_PUBLISHED: published or last[_PUBLISHED], _QUARANTINE: quarantine})
            return published_panel(spark, root)
        except FileExistsError:
            continue


def published_panel(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The panel that is published now; empty when no row has ever passed."""
    path = _current(spark, root)[_PUBLISHED]
    return read_version(spark, path, PANEL_SCHEMA) if path else spark.createDataFrame([], PANEL_SCHEMA)


def quarantined_rows(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The rows that the last publication set aside, with the names of the rules they break."""
    return spark.read.parquet(_current(spark, root)[_QUARANTINE])


def _current(spark: SparkSession, root: str | None) -> dict:
    last = CommitLog(spark, f"{TableStore(spark, root).root}/panel_publications").latest()
    if last is None:
        raise FileNotFoundError("no published panel yet; run publish_panel first")
    return last[1]
