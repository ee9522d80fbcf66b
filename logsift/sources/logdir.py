"""Reading log files straight from a directory of text files.

``read_log_directory`` turns a folder of plain or gzip-compressed text logs
into ``(path, line_no, value)`` rows:

* Spark's file listing already skips names starting with ``_`` or ``.``
  (``_SUCCESS`` markers, uploader leftovers); compressed files are decoded by
  their extension.
* Lines are split on LF only, so a CRLF file keeps its CR at the end of the
  value, as in the stored ``log_lines`` table. The line reader drops a
  UTF-8 byte-order mark at the very start of a file.
* Line numbers are exact and computed without moving the text: every
  split is read by one task in order, so ``monotonically_increasing_id``
  numbers a split's rows consecutively. One small row per split (its first
  id and row count) gives, with the running total of the earlier splits of
  its file, the offset from an id to a line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.session import fresh_dir


def read_log_directory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of every visible file under ``path``: ``(path, line_no, value)``.

    The per-split offsets are written to the session's shared checkpoint
    folder (one pass over the files) and joined by the scan that returns the
    lines. The planner knows the size of the written offsets and broadcasts
    them below the session's threshold; reports that need no line numbers
    read the folder without this step.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
    )
    splits = raw.groupBy("path", "block").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lines_before = F.coalesce(F.sum("n").over(before), F.lit(0))
    offsets = splits.select(
        "path", "block", "first_seq", "n", (lines_before - F.col("first_seq") + F.lit(1)).alias("base")
    )
    written = fresh_dir(spark, "line-offsets")
    offsets.write.parquet(written)
    offsets = spark.read.schema(offsets.schema).parquet(written)
    # The returned lines are computed later. Should the splits differ by then
    # (other split settings, changed files), a row misses its split or falls
    # outside the split's id range, and the job fails instead of numbering wrongly.
    known = F.col("seq").between(F.col("first_seq"), F.col("first_seq") + F.col("n") - 1)
    line_no = F.when(F.coalesce(known, F.lit(False)), F.col("seq") + F.col("base")).otherwise(
        F.raise_error(F.lit(f"input splits of {path} changed after their line offsets were computed"))
    )
    return raw.join(offsets, ["path", "block"], "left").select("path", line_no.cast("long").alias("line_no"), "value")


def log_date_from_path(path) -> F.Column:
    """The ``yyyy-MM-dd`` date in a ``<service>.<date>.<n>.log[.gz]`` file name, or null."""
    name = F.substring_index(path, "/", -1)
    text = F.regexp_extract(name, r"\.(\d{4}-\d{2}-\d{2})\.", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
