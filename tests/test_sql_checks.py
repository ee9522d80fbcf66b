"""Registered jobs against their DuckDB statements on the small stored tables and the odd copy."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from log_tables import data_root
from logsift.plans import analysis, duckdb_sql as sql, ingest, investigation, reports, saved, suite

TABLES = ("log_lines", "log_files", "report_lines", "report_requests", "incident_labels")

CASES = {
    "read_logs": (reports.read_logs, sql.READ_LOGS_SQL),
    "parse_logs": (reports.parse_logs, sql.PARSE_LOGS_SQL),
    "filter_pattern": (reports.filter_pattern, sql.FILTER_PATTERN_SQL),
    "filter_time_of_day": (reports.filter_time_of_day, sql.FILTER_TIME_OF_DAY_SQL),
    "level_report": (reports.level_report, sql.LEVEL_REPORT_SQL),
    "interval_level_report": (reports.interval_level_report, sql.INTERVAL_LEVEL_REPORT_SQL),
    "hourly_report": (reports.hourly_report, sql.HOURLY_REPORT_SQL),
    "ranked_hourly_report": (reports.ranked_hourly_report, sql.RANKED_HOURLY_REPORT_SQL),
    "logger_length_report": (reports.logger_length_report, sql.LOGGER_LENGTH_REPORT_SQL),
    "rank_error_hours": (reports.rank_error_hours, sql.RANK_ERROR_HOURS_SQL),
    "max_message_length": (reports.max_message_length, sql.MAX_MESSAGE_LENGTH_SQL),
    "level_distribution": (reports.level_distribution, sql.LEVEL_DISTRIBUTION_SQL),
    "longest_match_messages": (reports.longest_match_messages, sql.LONGEST_MATCH_MESSAGES_SQL),
    "order_report": (reports.order_report, sql.ORDER_REPORT_SQL),
    "write_split_report": (reports.write_split_report, sql.WRITE_SPLIT_REPORT_SQL),
    "write_single_csv": (reports.write_single_csv, sql.WRITE_SINGLE_CSV_SQL),
    "level_counts_by_day": (analysis.level_counts_by_day, sql.LEVEL_COUNTS_BY_DAY_SQL),
    "level_counts_by_host": (analysis.level_counts_by_host, sql.LEVEL_COUNTS_BY_HOST_SQL),
    "level_counts_by_service": (analysis.level_counts_by_service, sql.LEVEL_COUNTS_BY_SERVICE_SQL),
    "hourly_counts_by_host_day": (analysis.hourly_counts_by_host_day, sql.HOURLY_COUNTS_BY_HOST_DAY_SQL),
    "logger_level_counts": (analysis.logger_level_counts, sql.LOGGER_LEVEL_COUNTS_SQL),
    "thread_level_counts": (analysis.thread_level_counts, sql.THREAD_LEVEL_COUNTS_SQL),
    "top_error_loggers": (analysis.top_error_loggers, sql.TOP_ERROR_LOGGERS_SQL),
    "hourly_error_share": (analysis.hourly_error_share, sql.HOURLY_ERROR_SHARE_SQL),
    "busiest_hour_per_host": (analysis.busiest_hour_per_host, sql.BUSIEST_HOUR_PER_HOST_SQL),
    "error_burst_minutes": (analysis.error_burst_minutes, sql.ERROR_BURST_MINUTES_SQL),
    "logger_prefix_rollup": (analysis.logger_prefix_rollup, sql.LOGGER_PREFIX_ROLLUP_SQL),
    "level_hour_cube": (analysis.level_hour_cube, sql.LEVEL_HOUR_CUBE_SQL),
    "message_length_histogram": (analysis.message_length_histogram, sql.MESSAGE_LENGTH_HISTOGRAM_SQL),
    "top_longest_messages": (analysis.top_longest_messages, sql.TOP_LONGEST_MESSAGES_SQL),
    "daily_error_trend": (analysis.daily_error_trend, sql.DAILY_ERROR_TREND_SQL),
    "duplicate_line_report": (analysis.duplicate_line_report, sql.DUPLICATE_LINE_REPORT_SQL),
    "file_ingest_audit": (analysis.file_ingest_audit, sql.FILE_INGEST_AUDIT_SQL),
    "out_of_order_lines": (analysis.out_of_order_lines, sql.OUT_OF_ORDER_LINES_SQL),
    "late_arrivals": (analysis.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "late_file_dates": (analysis.late_file_dates, sql.LATE_FILE_DATES_SQL),
    "missing_hours_per_host_day": (analysis.missing_hours_per_host_day, sql.MISSING_HOURS_PER_HOST_DAY_SQL),
    "hourly_count_anomalies": (analysis.hourly_count_anomalies, sql.HOURLY_COUNT_ANOMALIES_SQL),
    "host_silence_gaps": (analysis.host_silence_gaps, sql.HOST_SILENCE_GAPS_SQL),
    "invalid_time_events": (analysis.invalid_time_events, sql.INVALID_TIME_EVENTS_SQL),
    "unparsed_line_quarantine": (analysis.unparsed_line_quarantine, sql.UNPARSED_LINE_QUARANTINE_SQL),
    "report_suite": (suite.report_suite, sql.REPORT_SUITE_SQL),
    "report_suite_by_day": (suite.report_suite_by_day, sql.REPORT_SUITE_BY_DAY_SQL),
    "validate_saved_reports": (saved.validate_saved_reports, sql.VALIDATE_SAVED_REPORTS_SQL),
    "read_saved_reports": (saved.read_saved_reports, sql.READ_SAVED_REPORTS_SQL),
    "rank_saved_hourly_report": (saved.rank_saved_hourly_report, sql.RANK_SAVED_HOURLY_REPORT_SQL),
    "merge_saved_hourly_reports": (saved.merge_saved_hourly_reports, sql.MERGE_SAVED_HOURLY_REPORTS_SQL),
    "saved_report_consistency": (saved.saved_report_consistency, sql.SAVED_REPORT_CONSISTENCY_SQL),
    "wrapping_interval_report": (investigation.wrapping_interval_report, sql.WRAPPING_INTERVAL_REPORT_SQL),
    "stack_trace_summary": (investigation.stack_trace_summary, sql.STACK_TRACE_SUMMARY_SQL),
    "merged_timeline": (investigation.merged_timeline, sql.MERGED_TIMELINE_SQL),
    "error_context_lines": (investigation.error_context_lines, sql.ERROR_CONTEXT_LINES_SQL),
    "error_episodes": (investigation.error_episodes, sql.ERROR_EPISODES_SQL),
    "first_seen_error_messages": (investigation.first_seen_error_messages, sql.FIRST_SEEN_ERROR_MESSAGES_SQL),
    "logger_error_rate_change": (investigation.logger_error_rate_change, sql.LOGGER_ERROR_RATE_CHANGE_SQL),
    "event_table_build": (ingest.build_event_table, sql.EVENT_TABLE_BUILD_SQL),
    "incremental_event_ingest": (ingest.incremental_event_ingest, sql.INCREMENTAL_EVENT_INGEST_SQL),
    "daily_report_upsert": (ingest.daily_report_upsert, sql.DAILY_REPORT_UPSERT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_statement(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, statement = CASES[name]
    df = job(spark, tables_dir)
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    res = _duck(tables_dir).execute(statement)
    assert [d[0] for d in res.description] == df.columns
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in res.fetchall())
    assert got == want


def test_anomalies_and_missing_hours_on_several_days(spark, scratch):
    # Made-up host with three days: hour 05 is quiet twice and busy once,
    # hour 07 is logged only on the first day.
    import datetime as dt

    from log_tables import FILES_SCHEMA, make_tables, write_tables

    texts, line_id = [], 0
    for file_id, burst in ((1, 1), (2, 1), (3, 10)):
        for k in range(burst):
            line_id += 1
            texts.append((line_id, file_id, f"05:00:{k:02d}.000 [t] INFO  A.B$ - m"))
    texts.append((line_id + 1, 1, "07:00:00.000 [t] ERROR A.B$ - m"))
    lines, _ = make_tables(spark, texts)
    lines = lines.withColumn("host", F.lit("h"))
    files = spark.createDataFrame(
        [
            (i, f"/srv/logs/h/app.2026-03-0{i}.0.log", "h", dt.date(2026, 3, i), "none", "LF", dt.datetime(2026, 3, 9))
            for i in (1, 2, 3)
        ],
        FILES_SCHEMA,
    )
    folder = write_tables(spark, scratch, lines, files)
    con = duckdb.connect()
    for t in ("log_lines", "log_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    got = analysis.hourly_count_anomalies(spark, folder, min_z=1.0)
    want = con.execute(sql.HOURLY_COUNT_ANOMALIES_SQL.replace(">= 2.5", ">= 1.0")).fetchall()
    assert sorted(repr(tuple(_norm(x) for x in r)) for r in got.collect()) == sorted(
        repr(tuple(_norm(x) for x in r)) for r in want
    )
    assert got.count() > 0
    missing = analysis.missing_hours_per_host_day(spark, folder)
    want = con.execute(sql.MISSING_HOURS_PER_HOST_DAY_SQL).fetchall()
    # Day one misses 22 hours, days two and three miss 23 each.
    assert missing.count() == len(want) == 68
