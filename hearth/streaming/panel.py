"""Keep the stored panel current from the three input streams, merging only changed years.

A refresh runs the series, survey and index streams over what has landed
since their last runs, then rebuilds only the panel years those new batches
touched. It writes these years alone and publishes a new panel version, which names
the new folders and those of untouched years. A commit log records, per run, the last batch of each
stream that the published panel reflects, so a refresh stopped at any point
picks up the batches it had not merged yet, and a refresh with no new batches
publishes nothing. Readers always see a complete version (see ``TableStore``).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.housing import DEFAULT_START, NATIONAL_SERIES
from hearth.operators import panel as panel_ops
from hearth.operators import survey as survey_ops
from hearth.plans.panel import read_panel
from hearth.sources.store import CommitLog, TableStore, year_folders
from hearth.streaming.index import IndexStream
from hearth.streaming.inputs import job_dir
from hearth.streaming.series import SeriesStream
from hearth.streaming.survey import SurveyStream

_STREAMS = ("series", "survey", "index")


def _national(series_means: DataFrame) -> DataFrame:
    """One row per year, one column per national series: the yearly means joined into the panel."""
    return (
        series_means.where(F.col("series_id").isin(NATIONAL_SERIES))
        .groupBy("year")
        .pivot("series_id", NATIONAL_SERIES)
        .agg(F.first("mean_value"))
        .select(F.col("year").cast("int").alias("year"), *NATIONAL_SERIES)
    )


def refresh(
    spark: SparkSession,
    source_dir: str,
    job: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> DataFrame:
    streams = _streams(spark, source_dir, job, root, start)
    streams.series.run(source_dir, start, files_per_trigger)
    streams.survey.run(source_dir, files_per_trigger)
    streams.index.run(source_dir, start, files_per_trigger)
    series, survey, index = streams.series, streams.survey, streams.index
    marks = {"series": series.means.last_batch(), "survey": survey.rows.last_batch(), "index": index.means.last_batch()}

    last = streams.log.latest()
    merged = last[1] if last else {s: -1 for s in _STREAMS}
    if last and all(marks[s] == merged[s] for s in _STREAMS):
        return read_panel(spark, merged["panel"])

    touched = (
        series.means.rows(after=merged["series"]).select("year")
        .unionByName(survey.survey(after=merged["survey"]).select("year"))
        .unionByName(index.means.rows(after=merged["index"]).select("year"))
        .distinct()
    )
    # At most one row per calendar year.
    years = [row.year for row in touched.collect() if row.year is not None]
    surveyed = survey.survey().where(F.col("year").isin(years))
    clean_survey = survey_ops.clean(surveyed)
    # Surveys leave out many years, whose means would be compared and shuffled for nothing.
    survey_years = [row.year for row in surveyed.select("year").distinct().collect()]
    index_yearly = index.yearly_means().where(F.col("year").isin(survey_years))
    national = _national(series.yearly_means().where(F.col("year").isin(years)))
    rebuilt = panel_ops.join_panel(index_yearly, clean_survey, national)
    written = TableStore(spark, root).write_years(rebuilt, "panel")

    def changed(folders: dict[str, str]) -> dict[str, str]:
        return {year: f for year, f in folders.items() if int(year) not in years} | written

    return read_panel(spark, _publish(spark, root, streams.log, changed, merged, marks))


class _Streams(NamedTuple):
    series: SeriesStream
    survey: SurveyStream
    index: IndexStream
    log: CommitLog


def _streams(spark: SparkSession, source_dir: str, job: str, root: str | None, start: str | None) -> _Streams:
    """The input streams that feed one panel, and the log of what the panel has taken from them."""
    base = job_dir(spark, job, source_dir, root, start)
    return _Streams(
        SeriesStream(spark, job_dir(spark, "series", source_dir, base, start)),
        SurveyStream(spark, job_dir(spark, "survey", source_dir, base)),
        IndexStream(spark, job_dir(spark, "index", source_dir, base, start)),
        CommitLog(spark, f"{base}/panel_commits"),
    )


def _publish(
    spark: SparkSession,
    root: str | None,
    log: CommitLog,
    changed: Callable[[dict[str, str]], dict[str, str]],
    taken: dict,
    marks: dict,
) -> str:
    """Commit the panel whose year folders ``changed`` makes of the current ones; returns its path.

    ``taken`` is the commit that the change was made from. Where a compaction has committed
    since, the change is applied to its folders; where a refresh has, this is an error.
    """
    store = TableStore(spark, root)
    while True:
        number, now = log.latest() or (-1, taken)
        if any(now[s] != taken[s] for s in _STREAMS):
            raise RuntimeError("another refresh of this panel ran at the same time; run it again")
        folders = year_folders(spark, now["panel"]) if "panel" in now else {}
        path = store.publish_years("panel", changed(folders))
        try:
            log.commit(number + 1, {**marks, "panel": path})
            return path
        except FileExistsError:
            continue


def compact_panel(
    spark: SparkSession, source_dir: str, job: str = "stream_panel", root: str | None = None, start: str | None = DEFAULT_START
) -> DataFrame:
    """Rewrite a streamed panel as one version and merge its streams' small batches; return the panel.

    After many small batches the panel's years lie in as many versions, and each refresh
    reads the outputs of all batches. Afterwards neither does. The panel's rows stay as
    they are. Readers see the old version or the new one, a stopped run leaves only unused
    folders, and the streams go on from where they were, also while this runs: years that
    a refresh has replaced meanwhile keep their newer rows. A compact panel isn't rewritten.
    """
    streams = _streams(spark, source_dir, job, root, start)
    streams.series.merge()
    streams.survey.rows.merge()
    streams.index.merge()
    last = streams.log.latest()
    if last is None:
        raise FileNotFoundError("no streamed panel yet; run the stream first")
    seen = year_folders(spark, last[1]["panel"])
    if len({folder.split("/")[0] for folder in seen.values()}) <= 1:
        return read_panel(spark, last[1]["panel"])
    written = TableStore(spark, root).write_years(read_panel(spark, last[1]["panel"]), "panel")
    while True:
        number, now = streams.log.latest()
        folders = year_folders(spark, now["panel"])
        folders = {year: written[year] if folder == seen.get(year) else folder for year, folder in folders.items()}
        path = TableStore(spark, root).publish_years("panel", folders)
        try:
            streams.log.commit(number + 1, {**now, "panel": path})
            return read_panel(spark, path)
        except FileExistsError:
            continue


def refresh_panel(
    spark: SparkSession, source_dir: str, root: str | None = None, start: str | None = DEFAULT_START
) -> DataFrame:
    """Bring the stored panel up to date with everything landed so far and return it.

    Columns: the panel's. Only years touched by input that arrived since the
    last refresh are rebuilt; a refresh with no new input changes nothing.
    """
    return refresh(spark, source_dir, "refresh_panel", root, start)


def stream_panel(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    start: str | None = DEFAULT_START,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the three input streams and keep their panel current; return the stored panel.

    ``files_per_trigger`` bounds each micro-batch, so a large backlog is taken
    in steps while a stored panel stays readable throughout.
    """
    return refresh(spark, source_dir, "stream_panel", root, start, files_per_trigger)
