"""Jobs over report files saved by earlier runs (the ``report_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import saved_reports as sr
from logsift.session import fresh_dir
from logsift.sources import tables


def validate_saved_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed saved report line with the reason."""
    return sr.invalid_report_lines(tables.report_lines(spark, tables_dir))


def read_saved_reports(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of every usable saved report; malformed lines go to a quarantine table."""
    lines = tables.report_lines(spark, tables_dir)
    path = quarantine_dir or fresh_dir(spark, "report-quarantine")
    sr.invalid_report_lines(lines).write.mode("errorifexists").parquet(path)
    return sr.read_saved_reports(lines)


def rank_saved_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's usable hourly report ranked by count, descending."""
    return sr.rank_saved_hourly_reports(tables.report_lines(spark, tables_dir))


def merge_saved_hourly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per hour over the usable hourly reports of all runs."""
    return sr.merge_saved_hourly_reports(tables.report_lines(spark, tables_dir))


def saved_report_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose saved reports contradict each other or show wrapped counters."""
    return sr.saved_report_consistency(tables.report_lines(spark, tables_dir))
