"""Looking into failures: expected rows written out by hand for small logs made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from log_tables import make_tables
from logsift.operators import failures, line_order
from logsift.operators.breakdowns import top_longest_messages
from logsift.operators.events import events_of
from logsift.operators.reports import level_counts_wrapping, longest_match_messages
from logsift.plans.suite import folder_report_suite

DAY = dt.date(2026, 3, 1)


def event(time, level="ERROR", logger="App", message="failed"):
    return f"{time} [main] {level} {logger}$ - {message}"


def events(spark, lines):
    return events_of(*make_tables(spark, lines), ("log_date",))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


TRACE = [
    "java.io.IOException: before any event",
    event("10:00:00.000"),
    "java.io.IOException: disk",
    "\tat app.Disk.write(Disk.java:1)",
    "Caused by: java.io.IOException",
    event("10:00:01.000", "WARN"),
    "app.Slow: late",
]


@pytest.mark.parametrize("chunk", [1, 2, 65536])
def test_traces_belong_to_the_event_above(spark, chunk):
    lines, _ = make_tables(spark, TRACE)
    assert rows(line_order.stack_trace_summary(lines.union(lines), chunk)) == [
        ("App", "ERROR", "java.io.IOException", 2, 1),
        ("App", "WARN", "app.Slow", 1, 1),
        (None, None, "java.io.IOException", 1, 0),
    ]


@pytest.mark.parametrize("chunk", [1, 3, 65536])
def test_context_reaches_across_chunks_and_stays_in_its_file(spark, chunk):
    texts = [(i, 1, event("10:00:00.000") if i == 4 else "text") for i in range(1, 9)] + [(9, 2, "text")]
    lines, _ = make_tables(spark, texts)
    shown = line_order.error_context(lines.union(lines), k=2, chunk_lines=chunk)
    assert rows(shown.select("line_id", "is_hit")) == [(i, i == 4) for i in (2, 3, 4, 5, 6)]


def test_episodes_split_after_a_longer_gap_only(spark):
    found = events(
        spark,
        [event("09:58:00.000", logger="Zeta"), event("10:03:00.000", logger="Beta"), event("10:08:00.001"),
         event("10:05:00.000", "INFO"), event("25:00:00.000")],
    )
    at = lambda *t: dt.datetime(2026, 3, 1, *t)
    assert {tuple(r) for r in failures.error_episodes(found.union(found)).collect()} == {
        ("host-1", at(9, 58), at(10, 3), 2, "Beta"),
        ("host-1", at(10, 8, 0, 1000), at(10, 8, 0, 1000), 1, "App"),
    }


def test_kinds_of_errors_and_numbers(spark):
    found = events(
        spark,
        [event("10:00:00.000", message="retry 3 of job-7af took 12 ms"), event("10:00:01.000", message="retry 4 of job-1 took 7 ms"),
         event("10:00:02.000", message=f"dur_ms={2**63}")],
    )
    assert rows(failures.first_seen_error_messages(found)) == [("dur_ms=#", DAY, 1, 1), ("retry # of job-# took # ms", DAY, 2, 2)]
    assert rows(failures.message_number_statistics(found.union(found))) == [(DAY, "App", 2, 7, 12, 9.5, 12)]


def test_error_rates_are_compared_with_earlier_days(spark):
    day = lambda i: dt.date(2026, 3, i)
    data = [(1, "App", day(1), "INFO"), (2, "App", day(1), "ERROR"), (3, "App", day(3), "ERROR"), (4, "App", day(4), "ERROR")]
    found = spark.createDataFrame(data, "line_id long, logger string, log_date date, level string")
    got = failures.logger_error_rate_change(found, factor=1.5).select("log_date", "error_share", "usual_share", "jumped")
    assert rows(got) == [(day(1), 0.5, None, False), (day(3), 1.0, 0.5, True), (day(4), 1.0, 0.75, False)]


def test_interval_past_midnight(spark):
    found = events(spark, [event(f"{t}:00:00.000") for t in ("05", "06", "12", "22", "23", "27")])
    assert rows(level_counts_wrapping(found)) == [("ERROR", 2)]
    assert rows(level_counts_wrapping(found, start="05:00:00.000", end="22:00:00.000")) == [("ERROR", 2)]
    assert rows(level_counts_wrapping(found, start="05:00:00.000", end="05:00:00.000")) == []


def test_ties_are_all_kept(spark):
    found = events(spark, [event("10:00:00.000", message=m) for m in ("timeout a", "timeout b", "timeout", "x")])
    found = found.union(found)
    assert [r[0] for r in rows(longest_match_messages(found, "timeout"))] == [1, 2, 3]
    assert rows(top_longest_messages(found, 2)) == [("ERROR", 1, 1, 9), ("ERROR", 1, 2, 9)]
    assert rows(top_longest_messages(found, 3)) == [("ERROR", 1, 1, 9), ("ERROR", 1, 2, 9), ("ERROR", 3, 3, 7)]


def test_reports_from_a_folder_of_text_logs(spark, tmp_path):
    inside, outside = event("20:00:00.000"), event("07:00:00.000", "INFO", "App.Long")
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_bytes(f"﻿{inside}\r\n{outside}\rtext\n".encode())
    (tmp_path / "logs" / "b.log.gz").write_bytes(gzip.compress(f"{inside}\n".encode()))
    (tmp_path / "logs" / "_c.log").write_text(inside)
    out = str(tmp_path / "out")
    assert rows(folder_report_suite(spark, str(tmp_path / "logs"), out_dir=out)) == [
        ("job1", "ERROR", 2, None),
        ("job2", "07", 1, None),
        ("job2", "20", 2, None),
        ("job2a", "07", 1, 2),
        ("job2a", "20", 2, 1),
        ("job3", "ERROR", 2, None),
        ("job3", "INFO", 1, None),
        ("job4", "ERROR", 3, None),
        ("job4", "INFO", 8, None),
    ]
    assert {"job1", "job2", "job2a", "job3", "job4"} <= set(os.listdir(out))
    with pytest.raises(FileExistsError):
        folder_report_suite(spark, str(tmp_path / "logs"), out_dir=out)
