"""Streaming jobs fed in several files and batches, stopped and restarted, end equal to batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from log_tables import LINES_SCHEMA, data_root, make_tables
from logsift.plans import analysis, ingest, reports, suite
from logsift.sources import tables
from logsift.streaming import jobs


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The small log_lines table cut into four files; the last one repeats some lines."""
    folder = os.path.join(data_root(), "sf0.001")
    lines = tables.log_lines(spark, folder)
    staged = tmp_path_factory.mktemp("parts")
    cuts = lines.withColumn("part", (F.col("line_id") * 7919) % 3)
    names = []
    for k in range(3):
        path = staged / f"part{k}"
        cuts.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(str(path))
        names.append(path)
    repeat = staged / "part3"
    lines.where(F.col("line_id") % 5 == 0).coalesce(1).write.parquet(str(repeat))
    names.append(repeat)
    files = []
    for i, path in enumerate(names):
        src = next(p for p in os.listdir(path) if p.endswith(".parquet"))
        files.append((path / src, f"log_lines-{i:03d}.parquet"))
    return folder, files


def _feed(files, source, upto):
    for src, name in files[:upto]:
        if not os.path.exists(os.path.join(source, name)):
            shutil.copy(src, os.path.join(source, name))


def _run(starter, spark, source, folder, out, **kw):
    stream = jobs.line_stream(spark, source, max_files_per_trigger=1)
    no_files = (jobs.start_dedup_lines, jobs.start_host_last_seen)
    args = (stream,) if starter in no_files else (stream, tables.log_files(spark, folder))
    q = starter(*args, out_dir=out, checkpoint=f"{out}/_checkpoint", **kw)
    q.awaitTermination()


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize(
    "start,keys,schema,batch",
    [
        (jobs.start_level_counts, ["level"], "level string, n long", reports.level_report),
        (
            jobs.start_hourly_counts_by_day,
            ["log_date", "hour", "level"],
            "log_date date, hour int, level string, n long",
            None,
        ),
        (jobs.start_host_last_seen, ["host"], "host string, last_received_at timestamp_ntz, n_lines long", None),
    ],
)
def test_restarted_stream_equals_batch(spark, parts, tmp_path, start, keys, schema, batch):
    folder, files = parts
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(source)
    _feed(files, source, 2)
    _run(start, spark, source, folder, out)
    _feed(files, source, 4)
    _run(start, spark, source, folder, out)
    got = jobs.latest(spark, out, keys, schema)
    if batch is not None:
        want = batch(spark, folder)
    elif start is jobs.start_hourly_counts_by_day:
        want = (
            analysis.hourly_counts_by_host_day(spark, folder)
            .where("log_date IS NOT NULL")
            .groupBy("log_date", "hour", "level")
            .agg(F.sum("n").cast("long").alias("n"))
        )
    else:
        raw = tables.log_lines(spark, folder).where("received_at IS NOT NULL").dropDuplicates(["line_id"])
        want = raw.groupBy("host").agg(F.max("received_at").alias("last_received_at"), F.count(F.lit(1)).alias("n_lines"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_event_ingest_and_dedup_across_restarts(spark, parts, tmp_path):
    folder, files = parts
    source, out, dd = str(tmp_path / "src"), str(tmp_path / "ev"), str(tmp_path / "dd")
    os.makedirs(source)
    for upto in (1, 4):
        _feed(files, source, upto)
        _run(jobs.start_event_ingest, spark, source, folder, out)
        _run(jobs.start_dedup_lines, spark, source, folder, dd)
    events = spark.read.parquet(f"{out}/events").drop("batch_id")
    want = ingest.build_event_table(spark, folder, str(tmp_path / "full"))
    assert _rows(events.select(*want.columns)) == _rows(want)
    deduped = spark.read.parquet(f"{dd}/updates").drop("batch_id")
    assert deduped.count() == deduped.select("line_id").distinct().count() == tables.log_lines(spark, folder).select(
        "line_id"
    ).distinct().count()


def test_error_alerts_fire_once(spark, parts, tmp_path):
    folder, files = parts
    source, out = str(tmp_path / "src"), str(tmp_path / "alerts")
    os.makedirs(source)
    for upto in (2, 4):
        _feed(files, source, upto)
        _run(jobs.start_error_alerts, spark, source, folder, out, threshold=2)
    alerts = spark.read.parquet(f"{out}/alerts")
    keys = ["host", "log_date", "minute"]
    assert alerts.count() == alerts.select(*keys).distinct().count()
    final = jobs.latest(spark, out, keys, "host string, log_date date, minute string, n long").where("n >= 2")
    want = analysis.error_burst_minutes(spark, folder, threshold=2)
    assert _rows(final.select(*want.columns)) == _rows(want)
    assert alerts.count() == want.count()


def test_stream_suite_equals_batch_suite(spark, parts, tmp_path):
    folder, files = parts
    source, out = str(tmp_path / "src"), str(tmp_path / "suite")
    os.makedirs(source)
    for upto in (1, 4):
        _feed(files, source, upto)
        _run(
            jobs.start_report_suite, spark, source, folder, out, pattern=r"[\w]+", start="19:55:33.412", end="23:50:06.281"
        )
    got = jobs.suite_reports(jobs.latest(spark, out, list(jobs.ROLLUP_KEYS), jobs.ROLLUP_SCHEMA))
    assert _rows(got) == _rows(suite.report_suite(spark, folder))
    assert len(os.listdir(f"{out}/reports")) >= 2


def test_a_line_behind_the_watermark_is_set_aside(spark, tmp_path):
    """Lines made up for the test arrive in four batches; the watermark is two hours behind the latest before a batch."""
    source, out, at = str(tmp_path / "src"), str(tmp_path / "out"), lambda clock: dt.datetime.fromisoformat(f"2026-03-01 {clock}")
    batches = [
        [(1, "10:10"), (2, "10:50")],
        [(3, "13:30"), (1, "10:10"), (4, "11:00")],  # a copy of line 1, and line 4, which is late but in time
        [(5, "11:20"), (6, "11:40"), (2, "10:50")],  # 11:30 has passed: line 5 is too late, the copy of line 2 not new
        [(7, "13:31"), (6, "11:40")],
    ]
    text = "10:00:00.000 [t] INFO App$ - x"
    _, files = make_tables(spark, [text])
    for batch in batches:
        rows = [(line, 1, "host-1", line, text, at(clock)) for line, clock in batch]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LINES_SCHEMA).parquet(source)
        jobs.start_windowed_counts(stream, files, out, f"{out}/_checkpoint").awaitTermination()
    assert [r.line_id for r in jobs.late_lines(spark.read.parquet(source), files, out).collect()] == [5]
    counts = sorted((r.window_start, r.n, r.final) for r in jobs.windowed_counts(spark, out).collect())
    assert counts == [(at("10:00"), 2, True), (at("11:00"), 2, False), (at("13:00"), 2, False)]
