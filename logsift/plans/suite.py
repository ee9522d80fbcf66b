"""Report-suite jobs: all five reports at once, per day, and per stored request.

The suite's rollup is checkpointed into the session's shared checkpoint
folder before the reports are derived and written, so the written folders
and the returned rows come from one evaluation and a lost executor costs a
recomputation of the small rollup only.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.grammar import (
    DEFAULT_END,
    DEFAULT_PATTERN,
    DEFAULT_START,
    check_bounds,
    inside_interval,
)
from logsift.operators import requests as rq
from logsift.operators.events import OPEN_LAYOUT, Layout, events_of
from logsift.operators.suite import suite_facts, suite_reports, suite_rollup, write_suite
from logsift.session import checkpointed, fresh_dir, refuse_existing
from logsift.sources import tables
from logsift.sources.collection import visible_lines

log = logging.getLogger(__name__)

# Requests whose report folders are written at the same time.
REQUEST_WRITERS = 4


def report_suite(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    out_dir: str | None = None,
) -> DataFrame:
    """job1, job2, job2a, job3 and job4 from one scan: ``(report, key, n, position)``.

    Writes ``out_dir/job1`` ... ``out_dir/job4``; refuses an existing ``out_dir``
    and fails the run when any report fails.
    """
    check_bounds(start, end)
    ev = events_of(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))
    return _deliver(suite_facts(ev, F.col("message").rlike(pattern), inside_interval(start, end)), out_dir)


def _deliver(facts: DataFrame, out_dir: str | None) -> DataFrame:
    """Write the five reports of ``facts`` into a new folder and return their rows."""
    spark = facts.sparkSession
    out_dir = out_dir or fresh_dir(spark, "suite")
    refuse_existing(spark, out_dir)
    reports = suite_reports(checkpointed(suite_rollup(facts)))
    write_suite(reports, out_dir)
    return reports


def _layout_facts(
    lines: DataFrame, layout: Layout, pattern: str, start: str, end: str, line_key: tuple[str, ...]
) -> DataFrame:
    check_bounds(start, end)
    return suite_facts(
        layout.records(lines, *line_key),
        F.col("message").rlike(pattern),
        inside_interval(start, end),
        first_record=F.col("record_no") == 0,
        record_key=(*line_key, "record_no") if line_key else (),
        hour=F.substring_index("time_text", ":", 1),
        measured=layout.measured,
    )


def layout_report_suite(
    spark: SparkSession,
    tables_dir: str,
    layout: Layout = OPEN_LAYOUT,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    out_dir: str | None = None,
) -> DataFrame:
    """The five reports for logs of another layout: ``(report, key, n, position)``.

    The hourly reports count every match in a line, the others the first.
    The hour is the time's text before its first colon. Folders are written as by :func:`report_suite`.
    """
    return _deliver(_layout_facts(_collection(spark, tables_dir), layout, pattern, start, end, ("line_id",)), out_dir)


def folder_report_suite(
    spark: SparkSession,
    logs_dir: str,
    layout: Layout = Layout(),
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    out_dir: str | None = None,
) -> DataFrame:
    """The five reports straight from a folder of plain or gzip text logs: ``(report, key, n, position)``.

    Lines end at LF, CR or CRLF; files and folders named ``_*`` or ``.*`` are
    skipped and a byte-order mark opening a file is dropped. Each line is one
    row, so the reports are a single aggregation over the scan.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(logs_dir)
    return _deliver(_layout_facts(lines, layout, pattern, start, end, ()), out_dir)


def report_suite_by_day(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    out_dir: str | None = None,
) -> DataFrame:
    """The five reports per log date: ``(log_date, report, key, n, position)``.

    Each report folder is partitioned by date (``job1/log_date=.../``); null
    dates form one group.
    """
    check_bounds(start, end)
    out_dir = out_dir or fresh_dir(spark, "suite-by-day")
    refuse_existing(spark, out_dir)
    ev = events_of(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir), ("log_date",))
    facts = suite_facts(ev, F.col("message").rlike(pattern), inside_interval(start, end), group=("log_date",))
    rollup = checkpointed(suite_rollup(facts, ("log_date",)))
    reports = suite_reports(rollup, ("log_date",))
    write_suite(reports, out_dir, ("log_date",))
    return reports


def validate_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored request with whether it can run and, if not, why."""
    return rq.validate_requests(tables.report_requests(spark, tables_dir))


def _collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visible_lines(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def request_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid request, matching events per level inside its interval."""
    reqs = rq.valid_requests(tables.report_requests(spark, tables_dir))
    return rq.request_interval_counts(_collection(spark, tables_dir), reqs)


def request_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid request with a bucket width, events and matches per bucket and level."""
    reqs = rq.valid_requests(tables.report_requests(spark, tables_dir))
    return rq.request_level_distribution(_collection(spark, tables_dir), reqs)


def report_suite_by_request(spark: SparkSession, tables_dir: str, reports_root: str | None = None) -> DataFrame:
    """The five reports for every valid stored request: ``(request_id, report, key, n, position)``.

    A request's reports are written under ``reports_root`` joined with its
    ``out_dir``. All requests are computed in one pass per distinct grammar;
    a request whose folders cannot be written is logged and does not stop
    the others.
    """
    reqs = rq.valid_requests(tables.report_requests(spark, tables_dir))
    if not reqs:
        return spark.createDataFrame([], "request_id long, report string, key string, n long, position int")
    root = reports_root or fresh_dir(spark, "requests")
    facts = rq.request_suite_facts(_collection(spark, tables_dir), reqs)
    rollup = checkpointed(suite_rollup(facts, ("request_id",)))
    reports = suite_reports(rollup, ("request_id",))

    def deliver(req: rq.Request) -> None:
        target = f"{root.rstrip('/')}/{req.out_dir.lstrip('/')}"
        try:
            refuse_existing(spark, target)
            write_suite(reports.where(F.col("request_id") == req.request_id).drop("request_id"), target)
        except Exception as exc:
            log.error("request %s (%s) failed: %s", req.request_id, req.name, exc)

    # Each request's folders are a few small jobs over the checkpointed
    # rollup; Spark runs jobs submitted from several threads side by side.
    with ThreadPoolExecutor(max_workers=min(REQUEST_WRITERS, len(reqs))) as pool:
        list(pool.map(deliver, reqs))
    return reports
