"""Small log tables built from plain lines, and the folder of stored test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


LINES_SCHEMA = "line_id long, file_id long, host string, line_no long, value string, received_at timestamp_ntz"
FILES_SCHEMA = (
    "file_id long, path string, host string, log_date date, compression string, line_ending string, "
    "arrived_at timestamp_ntz"
)


def make_tables(spark, lines, files=None, day=dt.date(2026, 3, 1)):
    """Build ``log_lines`` and ``log_files`` DataFrames from plain text lines.

    ``lines`` holds texts (file 1, line ids 1..) or ``(line_id, file_id, text)`` tuples;
    a repeated ``line_id`` is a re-delivered copy of the earlier row.
    """
    rows = []
    first_position = {}
    for i, item in enumerate(lines, start=1):
        if isinstance(item, str):
            line_id, file_id, text = i, 1, item
        else:
            line_id, file_id, text = item
        # A re-delivery is an exact copy of the row, its line number included.
        line_no = first_position.setdefault(line_id, i)
        rows.append((line_id, file_id, f"host-{file_id}", line_no, text, dt.datetime(2026, 3, 1, 12, 0, 0)))
    if files is None:
        ids = sorted({r[1] for r in rows})
        files = [
            (fid, f"/srv/logs/host-{fid}/app.{day}.0.log", f"host-{fid}", day, "none", "LF", dt.datetime(2026, 3, 2, 1))
            for fid in ids
        ]
    return spark.createDataFrame(rows, LINES_SCHEMA), spark.createDataFrame(files, FILES_SCHEMA)


def write_tables(spark, folder, lines_df, files_df):
    """Write the two tables as a tables folder (one Parquet folder each)."""
    lines_df.write.parquet(os.path.join(folder, "log_lines.parquet"))
    files_df.write.parquet(os.path.join(folder, "log_files.parquet"))
    return folder
