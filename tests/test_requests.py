"""Stored requests: validation reasons, and many requests in one pass against one run per request."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from log_tables import data_root
from logsift.operators import reports as rep
from logsift.operators import requests as rq
from logsift.operators.events import events_of
from logsift.plans import suite
from logsift.sources import tables

SCHEMA = (
    "request_id long, name string, line_pattern string, pattern string, start_time string, end_time string, "
    "levels array<string>, bucket_ms long, out_dir string"
)


def test_validation_reasons_in_order(spark):
    # Made-up parameter sets, one per failing check.
    rows = [
        (1, "ok", None, r"\w+", "00:00:00.000", "12:00:00.000", None, None, "/r/a"),
        (2, "no-pattern", None, None, "00:00:00.000", "12:00:00.000", None, None, "/r/b"),
        (3, "broken", None, "([a-z", "00:00:00.000", "12:00:00.000", None, None, "/r/c"),
        (4, "few-groups", r"(\d+) (\w+)", r"\w+", "00:00:00.000", "12:00:00.000", None, None, "/r/d"),
        (5, "midnight", None, r"\w+", "22:00:00.000", "24:00:00.000", None, None, "/r/e"),
        (6, "lower", None, r"\w+", "00:00:00.000", "12:00:00.000", ["error"], None, "/r/f"),
        (7, "zero", None, r"\w+", "00:00:00.000", "12:00:00.000", None, 0, "/r/g"),
        (8, "dup", None, r"\w+", "00:00:00.000", "12:00:00.000", None, None, "/r/a"),
        (9, "reversed", None, r"\w+", "18:00:00.000", "09:00:00.000", ["ERROR"], 86_400_000, "/r/h"),
        (10, "dup-of-invalid", None, r"\w+", "00:00:00.000", "12:00:00.000", None, None, "/r/b"),
    ]
    got = rq.validate_requests(spark.createDataFrame(rows, SCHEMA)).orderBy("request_id").collect()
    assert [(r.valid, r.reason) for r in got] == [
        (True, None),
        (False, "bad_pattern"),
        (False, "bad_pattern"),
        (False, "bad_grammar"),
        (False, "bad_time"),
        (False, "bad_levels"),
        (False, "bad_bucket"),
        (False, "duplicate_out_dir"),
        (True, None),
        (False, "duplicate_out_dir"),
    ]


@pytest.fixture(scope="module")
def stored(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines, files = tables.log_lines(spark, folder), tables.log_files(spark, folder)
    reqs = rq.valid_requests(tables.report_requests(spark, folder))
    return folder, lines, files, reqs


def test_interval_counts_equal_one_run_per_request(spark, stored):
    folder, lines, files, reqs = stored
    together = suite.request_interval_counts(spark, folder)
    for req in reqs:
        ev = events_of(lines, files, (), req.grammar)
        if req.levels is not None:
            ev = ev.where(F.col("level").isin(*req.levels))
        alone = rep.level_counts_in_interval(ev, req.pattern, req.start_time, req.end_time)
        want = sorted((r.level, r.n) for r in alone.collect())
        got = sorted((r.level, r.n) for r in together.where(F.col("request_id") == req.request_id).collect())
        assert got == want, req.name


def test_level_distribution_equal_one_run_per_request(spark, stored):
    folder, lines, files, reqs = stored
    together = suite.request_level_distribution(spark, folder)
    for req in [r for r in reqs if r.bucket_ms is not None]:
        ev = events_of(lines, files, (), req.grammar)
        if req.levels is not None:
            ev = ev.where(F.col("level").isin(*req.levels))
        alone = rep.level_distribution(ev, req.pattern, req.bucket_ms)
        want = sorted(tuple(r) for r in alone.select("bucket_ms", "level", "n", "n_matches").collect())
        got = sorted(
            tuple(r)
            for r in together.where(F.col("request_id") == req.request_id)
            .select("bucket_ms", "level", "n", "n_matches")
            .collect()
        )
        assert got == want, req.name


def test_suite_by_request_equals_one_run_per_request(spark, stored, scratch):
    from logsift.operators.events import parse_all_records

    folder, lines, files, reqs = stored
    together = suite.report_suite_by_request(spark, folder, reports_root=scratch)
    for req in reqs:
        ev = events_of(lines, files, (), req.grammar)
        recs = parse_all_records(lines, files, req.grammar)
        if req.levels is not None:
            ev = ev.where(F.col("level").isin(*req.levels))
            recs = recs.where(F.col("level").isin(*req.levels))
        hourly = (
            recs.where(F.col("message").rlike(req.pattern))
            .groupBy(F.substring("time_text", 1, 2).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        want = {("job2", r.hour, r.n) for r in hourly.collect()}
        want |= {("job3", r.level, r.n) for r in rep.level_counts(ev).collect()}
        want |= {
            ("job1", r.level, r.n)
            for r in rep.level_counts_in_interval(ev, req.pattern, req.start_time, req.end_time).collect()
        }
        want |= {("job4", r.level, r.max_len) for r in rep.max_logger_length(ev, req.pattern).collect()}
        got = {
            (r.report, r.key, r.n)
            for r in together.where((F.col("request_id") == req.request_id) & (F.col("report") != "job2a")).collect()
        }
        assert got == want, req.name
        assert os.path.isdir(os.path.join(scratch, req.out_dir.lstrip("/"), "job2a"))


# Made-up lines: two records glued together, a copy of a line, and lines without an event.
LINE = "10:20:30.400 [main] {} Shop$ - {}"
ODD_LINES = [
    (1, LINE.format("INFO", "paid")),
    (1, LINE.format("INFO", "paid")),
    (2, LINE.format("ERROR", "refused ") + LINE.format("INFO", "paid")),
    (3, None),
    (4, ""),
    (5, LINE.format("DEBUG", "")),
]
GLUED = r"(\d\d:\d\d:\d\d\.\d{3}) \[(.*?)\] ([A-Z]+) ([A-Za-z]+)\$ - (.*?)(?=\d\d:|$)"


def _request(request_id, pattern, start, end, levels=None):
    return rq.Request(request_id, str(request_id), GLUED, pattern, start, end, levels, None, f"/r/{request_id}")


def test_suite_facts_of_requests_that_share_records(spark):
    lines = spark.createDataFrame(ODD_LINES, "line_id long, value string")
    reqs = [
        _request(1, "paid", "10:00:00.000", "11:00:00.000"),
        _request(2, "refused", "10:00:00.000", "11:00:00.000", ("ERROR",)),
        _request(3, "paid", "11:00:00.000", "12:00:00.000", ("INFO", "ERROR")),
    ]
    facts = rq.request_suite_facts(lines, reqs)
    got = facts.select("request_id", "level", "hour", "matches", "inside", "first", "logger_len").collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "DEBUG", "10", False, True, True, 4),
        (1, "ERROR", "10", False, True, True, 4),
        (1, "INFO", "10", True, True, False, 4),
        (1, "INFO", "10", True, True, True, 4),
        (2, "ERROR", "10", True, True, True, 4),
        (3, "ERROR", "10", False, False, True, 4),
        (3, "INFO", "10", True, False, False, 4),
        (3, "INFO", "10", True, False, True, 4),
    ]


def test_copies_are_removed_before_records_are_repeated_per_request(spark):
    lines = spark.createDataFrame(ODD_LINES, "line_id long, value string")
    facts = rq.request_suite_facts(lines, [_request(i, "paid", "10:00:00.000", "11:00:00.000") for i in (1, 2)])
    steps = facts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    per_request = next(i for i, step in enumerate(steps) if "Generate explode" in step)
    removal = next(i for i, step in enumerate(steps) if "Aggregate" in step)
    assert per_request < removal  # a plan lists its last step first
