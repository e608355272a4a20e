"""Streaming jobs fed in several steps equal the batch jobs over the whole tables."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hearth.operators import series as series_ops
from hearth.plans import index as index_plans
from hearth.plans import panel as panel_plans
from hearth.plans import series as series_plans
from hearth.plans import survey as survey_plans
from hearth.schemas import INDEX_ID_COLUMNS
from hearth.sources.store import CommitLog, TableStore, year_folders
from hearth.streaming import batches
from hearth.streaming import index as index_stream
from hearth.streaming import panel as panel_stream
from hearth.streaming import rejects as reject_stream
from hearth.streaming import series as series_stream
from hearth.streaming import survey as survey_stream
from hearth.streaming.inputs import job_dir

TABLES = ["series_payloads", "survey_payloads", "home_value_wide", "state_codes", "series_catalog"]
PARTS = 3


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split(source: str, target: str, part: int) -> None:
    """Write the ``part``-th of PARTS slices of every table as one more file in its folder.

    Rows are dealt out in reverse order, so later landings often arrive first.
    """
    for name in TABLES:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        n = table.num_rows
        idx = [i for i in range(n - 1, -1, -1) if i % PARTS == part]
        pq.write_table(table.take(idx), os.path.join(folder, f"part-{part}.parquet"))


@pytest.fixture()
def landing(tmp_path, small_dir):
    """A landing folder that receives the test tables in PARTS steps."""
    target = str(tmp_path / "landing")
    os.makedirs(target)
    return lambda part: _split(small_dir, target, part) or target


def test_series_stream_in_steps(spark, landing, store_root, small_dir):
    for part in range(PARTS):
        target = landing(part)
        long = series_stream.stream_series_ingest(spark, target, store_root, files_per_trigger=1)
        yearly = series_stream.stream_series_yearly(spark, target, store_root)
    assert _rows(long) == _rows(series_plans.ingest_frame(spark.read.parquet(f"{small_dir}/series_payloads.parquet")))
    assert _rows(yearly) == _rows(series_plans.series_yearly_means(spark, small_dir))
    rejects = series_stream.stream_series_rejects(spark, target, store_root)
    assert _rows(rejects) == _rows(series_plans.series_payload_rejects(spark, small_dir))


def test_series_responses_are_stored_whole(spark, landing, store_root, small_dir):
    for part in range(PARTS):
        stream = series_stream.series_stream(spark, landing(part), store_root)
    stored = stream.landings.rows()
    assert stored.count() == stored.select("payload_id").distinct().count()
    want, means = _rows(stream.long()), _rows(stream.yearly_means())
    listed = series_ops.unpack(stored).count()
    stream.merge()
    # Merging drops the values that later landings replaced, and nothing else.
    assert series_ops.unpack(stream.landings.rows()).count() == sum(want.values()) < listed
    assert _rows(stream.long()) == want and _rows(stream.yearly_means()) == means


def test_survey_stream_in_steps(spark, landing, store_root, small_dir):
    for part in range(PARTS):
        rows = survey_stream.stream_survey_ingest(spark, landing(part), store_root)
    assert _rows(rows) == _rows(survey_plans.ingest_frame(spark.read.parquet(f"{small_dir}/survey_payloads.parquet")))


def test_index_stream_in_steps(spark, landing, store_root, small_dir):
    for part in range(PARTS):
        means = index_stream.stream_index_yearly(spark, landing(part), store_root)
    got = {(r.region_name, r.year): r.zhvi for r in means.collect()}
    want = {(r.region_name, r.year): r.zhvi for r in index_plans.index_yearly_means(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_only_regions_of_several_rows_are_compared(spark, tmp_path, store_root, monkeypatch):
    folder, compared, clean = tmp_path / "home_value_wide.parquet", [], index_stream.ops.clean
    folder.mkdir()

    def watched(packed):
        compared.append({row.region_name for row in packed.select("region_name").collect()})
        return clean(packed)

    def land(part, *rows):
        months = "m2001_01_31 double, m2001_02_28 double, m2002_01_31 double"
        ids = ", ".join(f"{c} string" for c in INDEX_ID_COLUMNS)
        wide = [(*[name] * len(INDEX_ID_COLUMNS), *values) for name, *values in rows]
        pq.write_table(spark.createDataFrame(wide, f"{ids}, {months}").toArrow(), folder / f"{part}.parquet")
        means = index_stream.stream_index_yearly(spark, str(tmp_path), store_root)
        return {(r.region_name, r.year): r.zhvi for r in means.collect()}

    monkeypatch.setattr(index_stream.ops, "clean", watched)
    first = land(0, ("Alone", 2.0, 4.0, None), ("Twice", 1.0, 3.0, 8.0), ("Twice", 1.0, 5.0, 8.0))
    assert first == {("Alone", 2001): 3.0, ("Twice", 2001): 3.0, ("Twice", 2002): 8.0}
    # A region that lands again is compared with what is stored of it.
    second = land(1, ("Alone", 2.0, 6.0, 9.0), ("New", None, 7.0, None))
    assert second == first | {("Alone", 2001): 4.0, ("Alone", 2002): 9.0, ("New", 2001): 7.0}
    assert compared == [{"Twice"}, {"Alone"}]


def test_reject_counts_in_steps(spark, landing, store_root, small_dir):
    for part in range(PARTS):
        counts = reject_stream.stream_reject_counts(spark, landing(part), store_root)
    want = Counter()
    for source, job in (("series", series_plans.series_payload_rejects), ("survey", survey_plans.survey_payload_rejects)):
        for r in job(spark, small_dir).groupBy("reason").count().collect():
            want[(source, r[0], r[1])] += 1
    assert _rows(counts) == want


def test_refresh_panel_merges_and_is_idempotent(spark, landing, store_root, small_dir):
    for part in range(PARTS):
        panel = panel_stream.refresh_panel(spark, landing(part), store_root)
    want = _rows(panel_plans.panel_frame(spark, small_dir))
    assert _rows(panel) == want
    log = CommitLog(spark, f"{job_dir(spark, 'refresh_panel', landing(PARTS - 1), store_root)}/panel_commits")
    number, _ = log.latest()
    again = panel_stream.refresh_panel(spark, landing(PARTS - 1), store_root)
    assert _rows(again) == want
    assert log.latest()[0] == number  # no new input, nothing published
    assert _rows(panel_plans.load_panel(spark, store_root)) == want


def _land_again(target: str, year: int) -> None:
    """Land one accepted survey response of ``year`` a second time, as one more file."""
    folder = os.path.join(target, "survey_payloads.parquet")
    table = pq.read_table(folder)
    rows = zip(table["http_status"].to_pylist(), table["survey_year"].to_pylist())
    accepted = [i for i, row in enumerate(rows) if row == (200, year)]
    pq.write_table(table.take(accepted[:1]), os.path.join(folder, f"again-{year}.parquet"))


def test_compaction_keeps_the_panel_and_the_stream(spark, landing, store_root, small_dir, monkeypatch):
    store, target = TableStore(spark, store_root), landing(0)
    panel_stream.stream_panel(spark, target, store_root, files_per_trigger=1)
    before = year_folders(spark, store.current("panel"))
    _land_again(target, 2014)
    want = _rows(panel_stream.stream_panel(spark, target, store_root))
    after = year_folders(spark, store.current("panel"))
    # A refresh writes only the years that it touches.
    assert before.keys() == after.keys() and {y for y in before if before[y] != after[y]} == {"2014"}

    # A run that stops before its commit leaves the panel as it was.
    with monkeypatch.context() as broken:
        broken.setattr(CommitLog, "commit", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            panel_stream.compact_panel(spark, target, root=store_root)
    assert _rows(panel_stream.stream_panel(spark, target, store_root)) == want

    # A refresh that runs while the years are rewritten wins where it has newer rows.
    write_years = TableStore.write_years

    def meanwhile(store, rows, table):
        monkeypatch.undo()
        written = write_years(store, rows, table)
        _land_again(target, 2016)
        panel_stream.stream_panel(spark, target, store_root)
        return written

    monkeypatch.setattr(TableStore, "write_years", meanwhile)
    assert _rows(panel_stream.compact_panel(spark, target, root=store_root)) == want
    compacted = panel_stream.compact_panel(spark, target, root=store_root)
    files = compacted.inputFiles()
    assert _rows(compacted) == want and len({f.split("version=")[1].split("/")[0] for f in files}) == 1
    # Compacting twice changes nothing, and the stream goes on.
    assert sorted(panel_stream.compact_panel(spark, target, root=store_root).inputFiles()) == sorted(files)
    landing(1)
    landing(2)
    panel = panel_stream.stream_panel(spark, target, store_root)
    assert _rows(panel) == _rows(panel_plans.panel_frame(spark, target))


def test_a_batch_reads_the_buckets_of_its_keys(spark, tmp_path):
    kind = spark.range(1).selectExpr("id", "cast(id AS string) AS name").schema
    table = batches.BatchTable(spark, str(tmp_path / "t"), kind, spread="name")
    table.write(spark.range(200).selectExpr("id", "cast(id AS string) AS name"), 0)
    table.write(spark.range(2).selectExpr("id + 500 AS id", "'7' AS name"), 1)
    few = table.rows(like=spark.range(1).selectExpr("'7' AS name"))
    assert {r.id for r in few.where("name = '7'").collect()} == {7, 500, 501}
    assert few.count() < 40 and table.rows().count() == 202
    table.merge()
    assert table.rows().count() == 202 and len(table.committed()) == 1


def test_of_two_equal_commits_one_fails(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "log"))
    log.commit(0, {"by": "first"})
    with pytest.raises(FileExistsError):
        log.commit(0, {"by": "second"})
    assert log.latest() == (0, {"by": "first"})


def test_merged_batches_read_the_same(spark, tmp_path):
    table = batches.BatchTable(spark, str(tmp_path / "t"), spark.range(1).selectExpr("id", "id AS v").schema)
    for batch in range(4):
        table.write(spark.range(3).selectExpr("id", f"id + {batch} AS v"), batch)
    want = _rows(table.latest(["id"]))
    table.merge(["id"])
    assert len(table.committed()) == 1 and table.last_batch() == 3 and table.rows().count() == 3
    table.write(spark.range(3).selectExpr("id", "id + 3 AS v"), 3)  # written again after the merge
    assert _rows(table.latest(["id"])) == want and table.rows().count() == 3
    table.write(spark.range(1).selectExpr("id", "id + 9 AS v"), 4)
    assert _rows(table.latest(["id"])) == Counter([(0, 9), (1, 4), (2, 5)])
    assert table.rows(after=3).count() == 1


def test_merging_shuffles_rows_once(spark, tmp_path):
    from hearth.streaming.batches import BatchTable

    table = BatchTable(spark, f"{tmp_path}/table", spark.range(1).selectExpr("id", "id AS v").schema, spread="id")
    for batch in range(3):
        table.write(spark.range(batch, 50).selectExpr("id", f"id + {batch} AS v"), batch)
    plan = table._merged(["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    table.merge(["id"])
    assert sorted(table.rows().collect()) == [(i, i + min(i, 2), min(i, 2)) for i in range(50)]


def test_refresh_panel_resumes_after_a_stop(spark, landing, store_root, small_dir):
    panel_stream.refresh_panel(spark, landing(0), store_root)
    target = landing(1)
    # A refresh that stopped after its streams took the new input, before it
    # merged the panel: the streams have progressed, the panel has not.
    base = job_dir(spark, "refresh_panel", target, store_root)
    series_stream.series_stream(spark, target, base)
    survey_stream.survey_stream(spark, target, base)
    index_stream.index_stream(spark, target, base)
    landing(2)
    panel = panel_stream.refresh_panel(spark, target, store_root)
    assert _rows(panel) == _rows(panel_plans.panel_frame(spark, small_dir))


def test_batch_table_counts_a_replayed_batch_once(spark, tmp_path):
    table = batches.BatchTable(spark, str(tmp_path / "t"), spark.range(1).selectExpr("id").schema)
    table.write(spark.range(3), 0)
    table.write(spark.range(5), 1)
    table.write(spark.range(5), 1)  # the same batch written again, as after a restart
    # A half-written attempt (no success marker) is ignored.
    os.makedirs(tmp_path / "t" / "batch=000000000001" / "attempt=v-99999999999999999999-partial")
    assert table.rows().count() == 8
    assert table.last_batch() == 1
