"""Incremental ingestion survives a stop half-way and ends equal to a full build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from log_tables import data_root, make_tables, write_tables
from logsift.plans import ingest, suite
from logsift.sources import tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _stop_at_commit(monkeypatch):
    """Make the next run fail when it writes its manifest entry, after its other output."""
    real = ingest._run_partition

    def stop(df, path, run):
        if path.endswith("/manifest"):
            raise RuntimeError("stopped before the commit")
        real(df, path, run)

    monkeypatch.setattr(ingest, "_run_partition", stop)
    return real


def test_increments_with_a_stopped_run_equal_the_full_build(spark, folder, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    assert ingest.ingest_increment(spark, folder, state, files_per_run=5) == 5
    assert ingest.ingest_increment(spark, folder, state, files_per_run=5) == 5
    # A run that wrote its events but stopped before committing its manifest entry.
    real = _stop_at_commit(monkeypatch)
    with pytest.raises(RuntimeError):
        ingest.ingest_increment(spark, folder, state, files_per_run=7)
    monkeypatch.setattr(ingest, "_run_partition", real)
    partial = ingest.committed(spark, state, "events")
    assert partial.count() == partial.select("line_id").distinct().count()
    final = ingest.ingest_until_current(spark, folder, state, files_per_run=7)
    full = ingest.build_event_table(spark, folder, str(tmp_path / "full"))
    assert _rows(final) == _rows(full)
    assert ingest.ingest_increment(spark, folder, state, files_per_run=7) == 0


def test_runs_end_at_arrival_cuts_and_equal_the_full_build(spark, folder, tmp_path):
    state = str(tmp_path / "cuts")
    cuts = ingest.arrival_cuts(tables.log_files(spark, folder), 4)
    assert 1 <= len(cuts) <= 3
    got = ingest.ingest_until_current(spark, folder, state, cuts=cuts)
    assert _rows(got) == _rows(ingest.build_event_table(spark, folder, str(tmp_path / "full")))
    spans = (
        spark.read.parquet(f"{state}/manifest")
        .groupBy("ingest_run")
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        .collect()
    )
    assert 2 <= len(spans) <= len(cuts) + 1
    for span in spans:
        assert not any(span["first"] < cut <= span["last"] for cut in cuts)


def test_each_cut_is_looked_up_once_without_a_cap(spark, folder, tmp_path, monkeypatch):
    looks, real = [], ingest.next_run
    monkeypatch.setattr(ingest, "next_run", lambda *args: looks.append(args[-1]) or real(*args))
    cuts = ingest.arrival_cuts(tables.log_files(spark, folder), 4)
    ingest.ingest_until_current(spark, folder, str(tmp_path / "state"), cuts=cuts)
    assert looks == [*cuts, None, None]  # the last look finds that no file is pending


def test_runs_keep_null_texts_and_dates_and_drop_copies(spark, tmp_path):
    event = "10:00:00.000 [main] INFO  App$ - started"
    lines, files = make_tables(spark, [(1, 1, event), (1, 1, event), (2, 2, None), (3, 2, event), (4, 3, "")])
    files = files.withColumn("log_date", F.when(F.col("file_id") != 2, F.col("log_date")))
    tables_dir = write_tables(spark, str(tmp_path / "t"), lines, files)
    state = str(tmp_path / "state")
    got = ingest.ingest_until_current(spark, tables_dir, state, files_per_run=1)
    assert sorted((r.line_id, r.log_date is None) for r in got.collect()) == [(1, False), (3, True)]
    assert _rows(got) == _rows(ingest.build_event_table(spark, tables_dir, str(tmp_path / "full")))
    aside, full = ingest.committed(spark, state, "quarantine"), ingest.quarantined(spark, str(tmp_path / "full"))
    assert _rows(aside) == _rows(full)


def test_event_table_rerun_replaces_output(spark, folder, tmp_path):
    out = str(tmp_path / "table")
    first = ingest.build_event_table(spark, folder, out).count()
    assert ingest.build_event_table(spark, folder, out).count() == first
    assert ingest.quarantined(spark, out).count() > 0


def test_daily_upserts_equal_reports_by_day_and_reruns_change_nothing(spark, folder, tmp_path):
    state = str(tmp_path / "daily")
    while ingest.upsert_daily_reports(spark, folder, state, files_per_run=6):
        pass
    table = ingest.daily_reports(spark, state)
    before = _rows(table)
    assert before == _rows(suite.report_suite_by_day(spark, folder))
    assert ingest.upsert_daily_reports(spark, folder, state, files_per_run=6) == 0
    assert _rows(ingest.daily_reports(spark, state)) == before


def test_daily_upsert_run_stopped_before_its_commit_is_redone_without_double_counting(
    spark, folder, tmp_path, monkeypatch
):
    state = str(tmp_path / "daily-stopped")
    assert ingest.upsert_daily_reports(spark, folder, state, files_per_run=9) == 9
    real = _stop_at_commit(monkeypatch)
    with pytest.raises(RuntimeError):
        ingest.upsert_daily_reports(spark, folder, state, files_per_run=9)
    monkeypatch.setattr(ingest, "_run_partition", real)
    while ingest.upsert_daily_reports(spark, folder, state, files_per_run=4):
        pass
    table = ingest.daily_reports(spark, state)
    assert _rows(table) == _rows(suite.report_suite_by_day(spark, folder))


def test_a_file_listed_late_with_an_early_arrival_is_ingested(spark, tmp_path):
    event = "10:00:00.000 [main] INFO  App$ - started"
    lines, files = make_tables(spark, [(1, 1, event), (2, 2, event)])
    early = files.withColumn("arrived_at", F.expr("arrived_at - make_dt_interval(cast(file_id as int))"))
    first = write_tables(spark, str(tmp_path / "first"), lines, early.where("file_id = 1"))
    state = str(tmp_path / "state")
    assert ingest.ingest_increment(spark, first, state) == 1
    both = write_tables(spark, str(tmp_path / "both"), lines, early)
    assert ingest.ingest_increment(spark, both, state) == 1
    assert {r.line_id for r in ingest.committed(spark, state, "events").collect()} == {1, 2}


def test_lines_of_an_unlisted_file_are_kept_without_a_date_until_it_is_listed(spark, tmp_path):
    event = "10:00:00.000 [main] INFO  App$ - started"
    lines, files = make_tables(spark, [(1, 1, event), (2, 2, event), (3, 2, "no event")])
    first = write_tables(spark, str(tmp_path / "first"), lines, files.where("file_id = 1"))
    both = write_tables(spark, str(tmp_path / "both"), lines, files)
    events, daily = str(tmp_path / "events"), str(tmp_path / "daily")
    for folder, dated in ((first, {1: True, 2: False}), (both, {1: True, 2: True})):
        got = ingest.ingest_until_current(spark, folder, events)
        assert {r.line_id: r.log_date is not None for r in got.collect()} == dated
        assert [r.line_id for r in ingest.committed(spark, events, "quarantine").collect()] == [3]
        assert _rows(got) == _rows(ingest.build_event_table(spark, folder))
        assert _rows(ingest.daily_report_upsert(spark, folder, daily)) == _rows(suite.report_suite_by_day(spark, folder))


def test_a_collection_without_events_gives_empty_tables(spark, tmp_path):
    lines, files = make_tables(spark, ["no event"])
    folder = write_tables(spark, str(tmp_path / "t"), lines, files)
    assert ingest.build_event_table(spark, folder).collect() == []
    assert ingest.incremental_event_ingest(spark, folder).collect() == []
    assert ingest.daily_report_upsert(spark, folder).collect() == []


def test_a_run_reads_only_row_groups_that_can_hold_its_files(spark, tmp_path):
    ids = spark.createDataFrame([(1,), (2,), (900,), (1000,)], "file_id long")
    kept = spark.range(1, 1001).withColumnRenamed("id", "file_id").where(ingest.within_ids(ids))
    assert [r.file_id for r in kept.orderBy("file_id").collect()] == [1, 2, 900, 1000]
    assert ingest.within_ids(ids.limit(0)) is None
