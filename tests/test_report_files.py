"""Report folders: bytes, order, layout, round trips and refusal to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException

from logsift.sources.report_files import read_report, write_report, write_single_csv, write_split_report


def _text(folder):
    parts = sorted(p for p in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    return [open(p).read() for p in parts]


@pytest.fixture
def levels(spark):
    return spark.createDataFrame([("WARN", 2), ("INFO", 4), ("DEBUG", 1), ("ERROR", 3)], "level string, n long")


def test_write_report_orders_and_refuses_existing(spark, scratch, levels):
    path = os.path.join(scratch, "job3")
    write_report(levels, path, ["level"])
    assert _text(path) == ["DEBUG,1\nERROR,3\nINFO,4\nWARN,2\n"]
    with pytest.raises(FileExistsError):
        write_report(levels, path, ["level"])


def test_hour_keeps_leading_zero_through_a_round_trip(spark, scratch):
    hours = spark.createDataFrame([("01", 5), ("23", 7)], "hour string, n long")
    path = os.path.join(scratch, "job2")
    write_report(hours, path, ["hour"])
    assert sorted(tuple(r) for r in read_report(spark, path, "hour", "n").collect()) == [("01", 5), ("23", 7)]


@pytest.mark.parametrize("bad", ["INFO,\n", "INFO,x1\n", "INFO\n"])
def test_malformed_saved_report_fails_the_read(spark, scratch, bad):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write("DEBUG,1\n" + bad)
    with pytest.raises((PySparkException, Exception)):
        read_report(spark, folder, "level", "n").collect()


def test_split_report_layout(spark, scratch, levels):
    path = os.path.join(scratch, "split")
    write_split_report(levels, path, "level", ("INFO",))
    assert _text(os.path.join(path, "bucket=0")) == ["DEBUG,1\nERROR,3\nWARN,2\n"]
    assert _text(os.path.join(path, "bucket=1")) == ["INFO,4\n"]
    with pytest.raises(FileExistsError):
        write_split_report(levels, path, "level", ("INFO",))


def test_single_csv_is_one_file_in_order(spark, scratch, levels):
    from logsift.operators.reports import order_report

    path = os.path.join(scratch, "single")
    write_single_csv(order_report(levels), path, ["position"], ["level", "n"])
    assert _text(path) == ["DEBUG,1\nERROR,3\nWARN,2\nINFO,4\n"]
