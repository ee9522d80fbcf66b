"""The one-scan suite equals the separate reports and writes the five folders."""

from __future__ import annotations

import glob
import os

import pytest

from log_tables import data_root
from logsift.plans import reports, suite


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_suite_equals_separate_reports(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("suite") / "out")
    rows = suite.report_suite(spark, folder, out_dir=out).collect()
    by = {}
    for r in rows:
        by.setdefault(r.report, set()).add((r.key, r.n, r.position))
    assert by["job3"] == {(r.level, r.n, None) for r in reports.level_report(spark, folder).collect()}
    assert by["job1"] == {(r.level, r.n, None) for r in reports.interval_level_report(spark, folder).collect()}
    assert by["job2"] == {(r.hour, r.n, None) for r in reports.hourly_report(spark, folder).collect()}
    assert by["job2a"] == {(r.hour, r.n, r.position) for r in reports.ranked_hourly_report(spark, folder).collect()}
    assert by["job4"] == {(r.level, r.max_len, None) for r in reports.logger_length_report(spark, folder).collect()}
    for name in ("job1", "job2", "job2a", "job3", "job4"):
        assert glob.glob(os.path.join(out, name, "part-*"))
    ranked = open(glob.glob(os.path.join(out, "job2a", "part-*"))[0]).read().splitlines()
    counts = [int(line.split(",")[1]) for line in ranked]
    assert counts == sorted(counts, reverse=True)
    with pytest.raises(FileExistsError):
        suite.report_suite(spark, folder, out_dir=out)


def test_suite_by_day_sums_to_suite(spark, folder):
    day = suite.report_suite_by_day(spark, folder)
    whole = {(r.key, r.n) for r in suite.report_suite(spark, folder).where("report = 'job3'").collect()}
    summed = day.where("report = 'job3'").groupBy("key").sum("n").collect()
    assert {(r[0], r[1]) for r in summed} == whole
    positions = day.where("report = 'job2a'").groupBy("log_date").agg({"position": "min"}).collect()
    assert {r[1] for r in positions} == {1}
