"""Saved report lines: every malformation, usable reports and cross-report checks.

All report lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from logsift.operators import saved_reports as sr

SCHEMA = "entry_id long, run_id long, report string, part_file string, line_no int, line string, written_at timestamp_ntz"


def _lines(spark, rows):
    at = dt.datetime(2026, 3, 30)
    full = [(i, run, rep, part, no, line, at) for i, (run, rep, part, no, line) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture
def lines(spark):
    p0, p1 = "part-r-00000", "part-r-00001"
    return _lines(
        spark,
        [
            # run 1: complete and consistent, CRLF line ends
            (1, "job1", p0, 1, "DEBUG,2\r"),
            (1, "job1", p1, 1, "INFO,3\r"),
            (1, "job2", p0, 1, "07,4"),
            (1, "job2", p0, 2, "7,1"),
            (1, "job2a", p0, 1, "07,4"),
            (1, "job2a", p0, 2, "7,1"),
            (1, "job3", p0, 1, "DEBUG,2"),
            (1, "job3", p1, 1, "INFO,3"),
            (1, "job4", p0, 1, "INFO,12"),
            # run 2: malformed lines, a wrapped counter, job1 above job3, job2a differing
            (2, "job1", p0, 1, "WARN,9"),
            (2, "job2", p0, 1, "INFO,"),
            (2, "job2a", p0, 1, "08,1"),
            (2, "job3", p0, 1, "WARN,-5"),
            (2, "job3", p0, 2, "a,b,c"),
            (2, "job4", p0, 1, ""),
            (2, "job4", p0, 2, "x,99999999999999999999"),
            (2, "job4", p0, 3, "y,1a"),
            (2, "job4", p0, 4, "nocomma"),
            # run 3: only an hourly report
            (3, "job2", p0, 1, "09,5"),
        ],
    )


def test_every_reason(lines):
    got = sorted((r.line, r.reason) for r in sr.invalid_report_lines(lines).collect())
    assert got == [
        ("", "blank"),
        ("INFO,", "no_count"),
        ("a,b,c", "extra_field"),
        ("nocomma", "no_count"),
        ("x,99999999999999999999", "bad_count"),
        ("y,1a", "bad_count"),
    ]


def test_unusable_reports_give_no_rows_and_keys_stay_text(lines):
    got = sr.read_saved_reports(lines)
    assert {(r.run_id, r.report) for r in got.collect()} == {
        (1, "job1"), (1, "job2"), (1, "job2a"), (1, "job3"), (1, "job4"), (2, "job1"), (2, "job2a"), (3, "job2")
    }
    keys = sorted(r.key for r in got.where("run_id = 1 AND report = 'job2'").collect())
    assert keys == ["07", "7"]


def test_rank_and_merge_hourly(lines):
    ranked = sorted((r.run_id, r.position, r.hour, r.n) for r in sr.rank_saved_hourly_reports(lines).collect())
    assert ranked == [(1, 1, "07", 4), (1, 2, "7", 1), (3, 1, "09", 5)]
    merged = sorted((r.hour, r.n, r.runs) for r in sr.merge_saved_hourly_reports(lines).collect())
    assert merged == [("07", 5, 1), ("09", 5, 1)]


def test_consistency_checks(spark, lines):
    # Run 2's job3 is unusable and run 3 lacks it, so nothing is compared with it.
    # Run 4's job3 is usable, counts fewer lines than job2 and has no WARN, which counts 0.
    p0 = "part-r-00000"
    fourth = [
        (4, "job1", p0, 1, "INFO,2"),
        (4, "job1", p0, 2, "WARN,1"),
        (4, "job2", p0, 1, f"07,{2**63 - 1}"),
        (4, "job2", p0, 2, f"08,{2**63 - 1}"),
        (4, "job3", p0, 1, "INFO,2"),
    ]
    got = sorted(
        (r.run_id, r.check, r.detail or "") for r in sr.saved_report_consistency(lines.union(_lines(spark, fourth))).collect()
    )
    assert got == [
        (3, "missing_report", "job1"),
        (3, "missing_report", "job2a"),
        (3, "missing_report", "job3"),
        (3, "missing_report", "job4"),
        (4, "hourly_exceeds_total", ""),
        (4, "job1_exceeds_job3", "WARN"),
        (4, "missing_report", "job2a"),
        (4, "missing_report", "job4"),
    ]


def test_negative_count_and_ranked_differs(spark):
    p0 = "part-r-00000"
    lines = _lines(
        spark,
        [
            (5, "job1", p0, 1, "INFO,1"),
            (5, "job2", p0, 1, "07,-3"),
            (5, "job2a", p0, 1, "08,-3"),
            (5, "job3", p0, 1, "INFO,4"),
            (5, "job4", p0, 1, "INFO,9"),
        ],
    )
    got = sorted((r.check, r.detail or "") for r in sr.saved_report_consistency(lines).collect())
    assert got == [("negative_count", "job2"), ("negative_count", "job2a"), ("ranked_differs", "")]
