"""Jobs for looking into failures, over a tables folder.

Each takes ``(spark, tables_dir, ...)`` and reads the stored collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import DEFAULT_PATTERN, check_bounds
from logsift.operators import failures, incidents, line_order
from logsift.operators.events import events_of
from logsift.operators.reports import level_counts_wrapping
from logsift.session import fresh_dir, refuse_existing
from logsift.sources import tables
from logsift.sources.collection import visible_lines
from logsift.sources.report_files import read_report, write_report


def _lines(spark: SparkSession, tables_dir: str, *file_columns: str) -> DataFrame:
    return visible_lines(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir), file_columns)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_of(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir), ("log_date",))


def stack_trace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions per logger and level of the event that logged them, and exception class."""
    return line_order.stack_trace_summary(_lines(spark, tables_dir))


def error_context_lines(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN, level: str = "ERROR", k: int = 3
) -> DataFrame:
    """Matching ERROR events with the lines around them in their files."""
    return line_order.error_context(_lines(spark, tables_dir), pattern, level, k)


def merged_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All hosts' lines in one order of time: ``(position, log_time, host, line_id, value)``.

    Lines that are no dated events stay under the one above them. The log is
    sorted into part files once; a line's position is its place in its part
    plus the sizes of the parts before, one small row each.
    """
    path = out_dir or fresh_dir(spark, "timeline")
    refuse_existing(spark, path)
    rows = line_order.timed_lines(_lines(spark, tables_dir, "log_date"))
    ordered = rows.orderBy(F.col("log_time").asc_nulls_last(), "host", "file_id", "line_no", "line_id")
    # The id of a row holds its part in the upper bits and its place there in the lower 33.
    ordered.select(F.monotonically_increasing_id().alias("place"), "log_time", "host", "line_id", "value").write.parquet(path)
    written = spark.read.schema("place long, log_time timestamp_ntz, host string, line_id long, value string").parquet(path)
    part = F.shiftright("place", 33).alias("part")
    sizes = written.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    position = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    # One row per part of the sort, at most the session's number of shuffle partitions.
    return written.withColumn("part", part).join(F.broadcast(before), "part").select(
        position.alias("position"), "log_time", "host", "line_id", "value"
    )


def wrapping_interval_report(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    start: str = "22:00:00.000",
    end: str = "06:00:00.000",
    out_dir: str | None = None,
) -> DataFrame:
    """Matching events per level in an interval that may run past midnight, written as ``level,n``."""
    check_bounds(start, end)
    path = out_dir or fresh_dir(spark, "wrapping")
    write_report(level_counts_wrapping(_events(spark, tables_dir), pattern, start, end), path, ["level"])
    return read_report(spark, path, "level", "n")


def logger_error_rate_change(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Daily ERROR share per logger against its usual share."""
    return failures.logger_error_rate_change(_events(spark, tables_dir), factor)


def error_episodes(spark: SparkSession, tables_dir: str, max_gap_minutes: float = 5) -> DataFrame:
    """Stretches of ERROR events per host, separated by quiet gaps."""
    return failures.error_episodes(_events(spark, tables_dir), max_gap_minutes)


def first_seen_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind of ERROR message with the date it first appeared."""
    return failures.first_seen_error_messages(_events(spark, tables_dir))


def message_number_statistics(spark: SparkSession, tables_dir: str, numbers: str = failures.DURATION) -> DataFrame:
    """Daily statistics per logger of numbers in messages, by default durations in milliseconds."""
    return failures.message_number_statistics(_events(spark, tables_dir), numbers)


def linked_incidents(spark: SparkSession, tables_dir: str, max_gap_minutes: float = 5, min_errors: int = 3) -> DataFrame:
    """Error episodes of all hosts joined into incidents, each host's clock read in its own time zone."""
    zones = tables.host_zones(spark, tables_dir)
    return incidents.linked_incidents(_events(spark, tables_dir), zones, max_gap_minutes, min_errors)


def co_occurring_errors(spark: SparkSession, tables_dir: str, minutes: int = 10, min_slots: int = 2) -> DataFrame:
    """Pairs of error kinds that hosts log at the same time, and how much more often than by chance."""
    return incidents.co_occurring_errors(_events(spark, tables_dir), minutes, min_slots)


def error_precursors(
    spark: SparkSession, tables_dir: str, minutes: float = 10, max_length: int = 3, min_percent: float = 1
) -> DataFrame:
    """Sequences of warnings that often come before error episodes."""
    return incidents.error_precursors(_events(spark, tables_dir), minutes, max_length, min_percent)


def rate_change_points(spark: SparkSession, tables_dir: str, min_days: int = 3, factor: float = 1.5) -> DataFrame:
    """The day on which a logger's volume changed for good."""
    return failures.rate_change_points(_events(spark, tables_dir), min_days, factor)
