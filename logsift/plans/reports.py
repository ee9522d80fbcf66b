"""Report jobs over a tables folder.

Each job takes ``(spark, tables_dir, ...)``, reads the collection from the
``log_lines`` and ``log_files`` tables, and returns a DataFrame. Jobs that
deliver report folders write them under ``out_dir`` (default: a new folder in
the session's shared checkpoint folder) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.grammar import (
    DEFAULT_END,
    DEFAULT_PATTERN,
    DEFAULT_START,
    EVENT_FIELDS,
    check_bounds,
)
from logsift.operators import events as ev_ops
from logsift.operators import reports as rep
from logsift.session import fresh_dir
from logsift.sources import tables
from logsift.sources.collection import collection_lines, one_per_line, visible_lines
from logsift.sources.report_files import read_report, write_report, write_single_csv as _write_single_csv
from logsift.sources.report_files import write_split_report as _write_split_report


def collection_events(spark: SparkSession, tables_dir: str, file_columns: tuple[str, ...] = ()) -> DataFrame:
    """Parsed events of the stored collection, one row per delivered copy."""
    return ev_ops.events_of(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir), file_columns)


def read_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every collection line with its file path: ``(line_id, file_id, path, line_no, value)``."""
    return collection_lines(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event with the five grammar fields as text."""
    return ev_ops.parse_logs(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def all_records_grammar(spark: SparkSession, tables_dir: str, name: str = "all-records") -> str:
    """The ``line_pattern`` of the stored request called ``name``."""
    rows = (
        tables.report_requests(spark, tables_dir)
        .where(F.col("name") == name)
        .select("line_pattern")
        .limit(2)
        .collect()
    )
    if len(rows) > 1:
        raise ValueError(f"more than one stored request is named {name!r}")
    if not rows or rows[0][0] is None:
        raise ValueError(f"no stored request named {name!r} with a line_pattern")
    return rows[0][0]


def parse_all_records(spark: SparkSession, tables_dir: str, grammar: str | None = None) -> DataFrame:
    """One row per non-overlapping grammar match in each collection line."""
    grammar = grammar or all_records_grammar(spark, tables_dir)
    return ev_ops.parse_all_records(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir), grammar)


def filter_pattern(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Events whose message contains a match of ``pattern``."""
    picked = ev_ops.filter_pattern(collection_events(spark, tables_dir), pattern)
    return one_per_line(picked.select("line_id", *EVENT_FIELDS))


def filter_time_of_day(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Events strictly inside the time-of-day interval; bounds checked before reading."""
    check_bounds(start, end)
    picked = ev_ops.filter_time_of_day(collection_events(spark, tables_dir), start, end)
    return one_per_line(picked.select("line_id", *EVENT_FIELDS))


def _layout_events(spark: SparkSession, tables_dir: str, layout: ev_ops.Layout | None, every: bool = False) -> DataFrame:
    """Events of the collection; with a ``layout``, each line's first record in it, or ``every`` one with an id of its own."""
    if layout is None:
        return collection_events(spark, tables_dir)
    lines = visible_lines(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))
    records = layout.records(lines, "line_id")
    return records.withColumn("line_id", F.struct("line_id", "record_no")) if every else records.where("record_no = 0")


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or fresh_dir(spark, purpose)


def level_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, layout: ev_ops.Layout | None = None
) -> DataFrame:
    """job3: events per level, written as a headerless ``level,n`` folder.

    This and the next four reports read lines of another grammar when given its ``layout``.
    """
    path = _out(spark, out_dir, "job3")
    write_report(rep.level_counts(_layout_events(spark, tables_dir, layout)), path, ["level"])
    return read_report(spark, path, "level", "n")


def interval_level_report(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    out_dir: str | None = None,
    layout: ev_ops.Layout | None = None,
) -> DataFrame:
    """job1: matching events per level inside the interval, written as ``level,n``."""
    check_bounds(start, end)
    path = _out(spark, out_dir, "job1")
    report = rep.level_counts_in_interval(_layout_events(spark, tables_dir, layout), pattern, start, end)
    write_report(report, path, ["level"])
    return read_report(spark, path, "level", "n")


def hourly_report(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    out_dir: str | None = None,
    layout: ev_ops.Layout | None = None,
) -> DataFrame:
    """job2: matching events per hour text, written as ``hour,n`` with hours ascending."""
    path = _out(spark, out_dir, "job2")
    write_report(rep.hourly_counts(_layout_events(spark, tables_dir, layout, every=True), pattern), path, ["hour"])
    return read_report(spark, path, "hour", "n")


def ranked_hourly_report(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    out_dir: str | None = None,
    layout: ev_ops.Layout | None = None,
) -> DataFrame:
    """job2a: write the hourly report, re-read it, rank it and write the ranking.

    The ranking reads the written folder, not the in-memory aggregate, as a
    two-step report does; hour texts keep their leading zero through the
    round trip. ``out_dir`` receives ``job2`` and ``job2a``.
    """
    base = _out(spark, out_dir, "job2a")
    hourly_path, ranked_path = f"{base}/job2", f"{base}/job2a"
    write_report(rep.hourly_counts(_layout_events(spark, tables_dir, layout, every=True), pattern), hourly_path, ["hour"])
    ranked = rep.rank_hours(read_report(spark, hourly_path, "hour", "n"))
    write_report(ranked, ranked_path, ["position"], ["hour", "n"])
    return ranked


def logger_length_report(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    out_dir: str | None = None,
    layout: ev_ops.Layout | None = None,
) -> DataFrame:
    """job4: per level, the longest logger name among matching events, written as ``level,max_len``.

    A ``layout`` may name another field to measure.
    """
    path = _out(spark, out_dir, "job4")
    field = layout.measured if layout else "logger"
    write_report(rep.max_logger_length(_layout_events(spark, tables_dir, layout), pattern, field), path, ["level"])
    return read_report(spark, path, "level", "max_len")


def rank_error_hours(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    levels: Sequence[str] = ("ERROR",),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Hours ordered by their number of matching ERROR events."""
    return rep.rank_error_hours(collection_events(spark, tables_dir), pattern, levels, start, end)


def max_message_length(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, ignore_spaces: bool = True
) -> DataFrame:
    """Per level, the longest matching message."""
    return rep.max_message_length(collection_events(spark, tables_dir), pattern, ignore_spaces)


def level_distribution(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, width_ms: int = 3_600_000
) -> DataFrame:
    """Matching events and pattern instances per level and time-of-day bucket."""
    return rep.level_distribution(collection_events(spark, tables_dir), pattern, width_ms)


def longest_match_messages(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per level, the events holding the longest pattern instance."""
    return rep.longest_match_messages(collection_events(spark, tables_dir), pattern)


def order_report(spark: SparkSession, tables_dir: str, isolate: Sequence[str] = ("INFO",)) -> DataFrame:
    """The level report in delivered order: ``(position, level, n)``."""
    return rep.order_report(rep.level_counts(collection_events(spark, tables_dir)), "level", isolate)


def write_split_report(
    spark: SparkSession, tables_dir: str, isolate: Sequence[str] = ("INFO",), out_dir: str | None = None
) -> DataFrame:
    """Write the level report as ``bucket=1`` (isolated levels) and ``bucket=0`` folders."""
    path = _out(spark, out_dir, "split")
    _write_split_report(rep.level_counts(collection_events(spark, tables_dir)), path, "level", isolate)
    back = spark.read.schema("level string, n long, bucket int").csv(path, header=False, mode="FAILFAST")
    return back.select("bucket", "level", "n")


def write_single_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the level report as one CSV file in delivered order; return ``(position, level, n)``."""
    path = _out(spark, out_dir, "single")
    ordered = rep.order_report(rep.level_counts(collection_events(spark, tables_dir)))
    _write_single_csv(ordered, path, ["position"], ["level", "n"])
    return rep.order_report(read_report(spark, path, "level", "n"))
