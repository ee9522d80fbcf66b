"""Breakdown, quality and anomaly jobs over a tables folder.

Each job takes ``(spark, tables_dir, ...)`` and returns a DataFrame built on
the stored collection (``log_lines`` minus hidden files, copies removed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.functions.grammar import DEFAULT_PATTERN
from logsift.operators import breakdowns as bd
from logsift.operators import quality as qa
from logsift.operators.events import events_of, parse_lines
from logsift.sources import tables
from logsift.sources.collection import one_per_line, service_name, visible_lines


def _events(spark: SparkSession, tables_dir: str, *file_columns: str) -> DataFrame:
    return events_of(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir), tuple(file_columns))


def level_counts_by_day(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return bd.level_counts_by_day(_events(spark, tables_dir, "log_date"), pattern)


def level_counts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.level_counts_by_host(_events(spark, tables_dir))


def level_counts_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per service (from the file name) and level.

    The service is derived on the file table before the join, so the join
    carries a short name rather than the path.
    """
    files = tables.log_files(spark, tables_dir)
    files = files.withColumn("service", service_name("path"))
    return bd.level_counts_by_service(events_of(tables.log_lines(spark, tables_dir), files, ("service",)))


def hourly_counts_by_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.hourly_counts_by_host_day(_events(spark, tables_dir, "log_date"))


def logger_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.logger_level_counts(_events(spark, tables_dir))


def thread_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.thread_level_counts(_events(spark, tables_dir))


def top_error_loggers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return bd.top_error_loggers(_events(spark, tables_dir), k)


def hourly_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.hourly_error_share(_events(spark, tables_dir))


def busiest_hour_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.busiest_hour_per_host(_events(spark, tables_dir))


def error_burst_minutes(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    return bd.error_burst_minutes(_events(spark, tables_dir, "log_date"), threshold)


def logger_prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.logger_prefix_rollup(_events(spark, tables_dir))


def level_hour_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.level_hour_cube(_events(spark, tables_dir))


def message_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.message_length_histogram(_events(spark, tables_dir))


def top_longest_messages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return bd.top_longest_messages(_events(spark, tables_dir), k)


def daily_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bd.daily_error_trend(_events(spark, tables_dir, "log_date"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.duplicate_line_report(tables.log_lines(spark, tables_dir))


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.file_ingest_audit(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.out_of_order_lines(_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, max_delay_hours: float = 24) -> DataFrame:
    return qa.late_arrivals(_events(spark, tables_dir, "log_date"), max_delay_hours)


def late_file_dates(spark: SparkSession, tables_dir: str, max_delay_hours: float = 24) -> DataFrame:
    return qa.late_file_dates(tables.log_files(spark, tables_dir), max_delay_hours)


def missing_hours_per_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.missing_hours_per_host_day(_events(spark, tables_dir, "log_date"))


def host_silence_gaps(spark: SparkSession, tables_dir: str, bucket_ms: int = 60_000) -> DataFrame:
    """Per host and log date, the longest stretch without events."""
    return qa.host_silence_gaps(_events(spark, tables_dir, "log_date"), bucket_ms)


def hourly_count_anomalies(spark: SparkSession, tables_dir: str, min_z: float = 2.5) -> DataFrame:
    return qa.hourly_count_anomalies(_events(spark, tables_dir, "log_date"), min_z)


def invalid_time_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.invalid_time_events(_events(spark, tables_dir))


def unparsed_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection lines the grammar rejects, written to a quarantine table and read back."""
    from logsift.session import fresh_dir

    lines = visible_lines(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))
    rejected = one_per_line(qa.unparsed_lines(lines))
    path = out_dir or fresh_dir(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sampled_lines(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 0) -> DataFrame:
    """The same number of lines from every host and level, for people to read or label."""
    lines = parse_lines(tables.log_lines(spark, tables_dir), keep=("line_id", "file_id", "host", "value"))
    return bd.sampled_lines(visible_lines(lines, tables.log_files(spark, tables_dir)), k, seed)
