"""Reading a directory of text logs: plain, gzip and CRLF files alike, hidden files skipped.

All file contents are made up for the test.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from logsift.sources.logdir import log_date_from_path, read_log_directory


def _write(path, data: bytes, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)


def test_directory_read(spark, scratch):
    root = os.path.join(scratch, "logs")
    _write(f"{root}/h1/app.2026-03-01.0.log", b"a1\na2\na3\n")
    _write(f"{root}/h1/app.2026-03-02.0.log.gz", b"b1\nb2\n", compress=True)
    # The line reader drops the byte-order mark at the start of this CRLF file.
    _write(f"{root}/h2/app.2026-03-01.0.log", "﻿c1\r\nc2\r\n\r\n".encode())
    _write(f"{root}/h2/.app.2026-03-01.log.tmp", b"hidden\n")
    _write(f"{root}/h2/_SUCCESS", b"")
    rows = read_log_directory(spark, root).select(
        F.substring_index("path", "/", -1).alias("name"), "line_no", "value"
    )
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("app.2026-03-01.0.log", 1, "a1"),
        ("app.2026-03-01.0.log", 1, "c1\r"),
        ("app.2026-03-01.0.log", 2, "a2"),
        ("app.2026-03-01.0.log", 2, "c2\r"),
        ("app.2026-03-01.0.log", 3, "\r"),
        ("app.2026-03-01.0.log", 3, "a3"),
        ("app.2026-03-02.0.log.gz", 1, "b1"),
        ("app.2026-03-02.0.log.gz", 2, "b2"),
    ]


def test_line_numbers_are_exact_across_splits(spark, scratch):
    root = os.path.join(scratch, "big")
    n = 20000
    _write(f"{root}/app.2026-03-01.0.log", "".join(f"line {i}\n" for i in range(1, n + 1)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_log_directory(spark, root)
        assert df.rdd.getNumPartitions() >= 1
        bad = df.where(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("value")).count()
        assert bad == 0 and df.count() == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_log_date_from_path(spark):
    df = spark.createDataFrame(
        [("/srv/logs/h/app.2026-03-01.0.log",), ("/srv/logs/h/app.log.gz",), ("/x/app.2026-13-45.0.log",)], "p string"
    )
    assert [str(r.d) if r.d else None for r in df.select(log_date_from_path("p").alias("d")).collect()] == [
        "2026-03-01",
        None,
        None,
    ]


def test_changed_splits_fail_instead_of_misnumbering(spark, scratch):
    root = os.path.join(scratch, "resplit")
    _write(f"{root}/app.2026-03-01.0.log", "".join(f"line {i}\n" for i in range(1, 5001)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_log_directory(spark, root)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with pytest.raises(Exception, match="changed after their line offsets"):
        df.where(F.col("line_no") < 0).count()
