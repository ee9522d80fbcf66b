"""The log collection: the delivered lines that belong to real log files.

Two rules turn ``log_lines`` into the collection:

* lines of files whose name starts with ``_`` or ``.`` (uploader leftovers,
  ``_SUCCESS`` markers) are not part of it; lines of files missing from
  ``log_files`` are;
* a line delivered several times counts once. Re-deliveries are exact copies
  of the original row, so every per-row step (parsing, filtering, projecting,
  joining file attributes) gives the copies identical results. Jobs therefore
  de-duplicate *after* they have narrowed rows to the columns they need
  (:func:`one_per_line`), which keeps the de-duplication shuffle small: a few
  bytes per line instead of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hidden_path(path: Column | str) -> Column:
    """True when the last name of ``path`` starts with ``_`` or ``.``."""
    return F.substring_index(path, "/", -1).rlike(r"^[_.]")


def service_name(path: Column | str) -> Column:
    """The service of a log file: its file name up to the first '.'.

    Log files are named ``<service>.<date>.<n>.log[.gz]`` or ``<service>.log``.
    """
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def visible_lines(lines: DataFrame, files: DataFrame, file_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lines that are not in hidden files, with ``file_columns`` from ``log_files``.

    Without file columns this is an anti join against the (few) hidden files;
    with them, a left join that keeps lines of unlisted files (their file
    columns are null). The planner broadcasts the file side while its size
    statistics stay under the broadcast threshold and otherwise shuffles both
    sides on ``file_id``, where adaptive execution splits a hot file.
    Copies of a line are kept; see :func:`one_per_line`.
    """
    if not file_columns:
        hidden = files.where(hidden_path("path")).select("file_id")
        return lines.join(hidden, "file_id", "left_anti")
    meta = files.select(
        "file_id",
        *[F.col(c) for c in file_columns if c != "file_id"],
        hidden_path("path").alias("_hidden_file"),
    )
    return (
        lines.join(meta, "file_id", "left")
        .where(~F.coalesce(F.col("_hidden_file"), F.lit(False)))
        .drop("_hidden_file")
    )


def one_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``.

    Apply it after narrowing ``df`` to the columns a job needs. Copies of a
    line are identical rows and every column is computed from the row, so
    removing duplicate rows leaves exactly one per ``line_id``. Grouping on
    all columns plans as a hash aggregation with partial de-duplication
    before the shuffle (a ``dropDuplicates`` on ``line_id`` alone would keep
    ``first()`` of each string column, which needs a sort-based aggregation).
    The shuffle hashes rows on all their columns, ``line_id`` among them, so
    rows spread evenly however skewed hosts, files or levels are.
    """
    return df.distinct()


def collection_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The collection with its file path: one row per line, copies removed."""
    rows = visible_lines(lines, files, ("path",)).select("line_id", "file_id", "path", "line_no", "value")
    return one_per_line(rows)
