"""Building and maintaining the event table.

* ``build_event_table``: parse the whole collection once into an event table
  partitioned by ``log_date``, plus a quarantine of lines that are not
  events. A rerun replaces both.
* ``ingest_increment`` / ``ingest_until_current``: keep an event table
  current by ingesting files in arrival order. Each run writes its lines
  into its own ``ingest_run=N`` partition (replacing it on a retry) and then
  commits the run by writing its file list to the manifest. Readers only see
  committed runs, so a run that stopped half-way is invisible and is redone
  identically on restart: no line is lost or stored twice.
* ``upsert_daily_reports``: keep per-day reports current; each run
  aggregates only its newly arrived files, merges that small rollup into
  the stored rollups of the dates they touch and replaces those dates'
  partitions of the report table.

Pending files are those no committed run has taken, up to an arrival time
(``until``) or a number of files (``files_per_run``). No list of file ids
passes through the driver: a run's ids are summed up as at most
:data:`ID_RANGES` ranges, which are pushed down to the Parquet scan.

Lines of files that ``log_files`` does not list yet belong to the collection
under a null date. Once no listed file is pending, a run stores them aside,
replacing the earlier state; when their file is listed, they are ingested
with it under its date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.grammar import (
    DEFAULT_END,
    DEFAULT_PATTERN,
    DEFAULT_START,
    EVENT_FIELDS,
    LOG_GRAMMAR,
    check_bounds,
    inside_interval,
)
from logsift.operators.events import parse_lines
from logsift.operators.quality import rejection_reason
from logsift.operators.suite import suite_facts, suite_reports, suite_rollup
from logsift.session import checkpointed, fresh_dir, path_exists
from logsift.sources import tables
from logsift.sources.collection import hidden_path, one_per_line, visible_lines

EVENT_COLUMNS = ("line_id", "file_id", "host", "log_date", "line_no", *EVENT_FIELDS)
EVENT_SCHEMA = (
    "line_id long, file_id long, host string, log_date date, line_no long, "
    "time_text string, thread string, level string, logger string, message string"
)
QUARANTINE_COLUMNS = ("line_id", "file_id", "line_no", "value", "reason")

# Events and quarantined lines are written by one pass into one table, partitioned by ``kind`` and date.
STORED_SCHEMA = f"{EVENT_SCHEMA}, value string, reason string, kind string"
STORED_COLUMNS = (*EVENT_COLUMNS, "value", "reason", "kind")

# Ranges of file ids that a run pushes down to the scan at most.
ID_RANGES = 64


def sorted_out(lines: DataFrame) -> DataFrame:
    """Every line as an event (``kind`` ``events``: the five fields) or not (``quarantine``: text and reason)."""
    is_event = F.col("value").rlike(LOG_GRAMMAR)
    fields = [F.when(is_event, F.regexp_extract("value", LOG_GRAMMAR, i + 1)).alias(n) for i, n in enumerate(EVENT_FIELDS)]
    return lines.select(
        "line_id",
        "file_id",
        "host",
        "line_no",
        *fields,
        F.when(~is_event, F.col("value")).alias("value"),
        F.when(~is_event, rejection_reason()).alias("reason"),
        F.when(is_event, F.lit("events")).otherwise(F.lit("quarantine")).alias("kind"),
    )


def _store(rows: DataFrame, path: str) -> None:
    """Replace ``path`` with ``rows``, copies removed.

    The rebalance gathers each date into files of the advisory partition size
    and splits busy dates, so the number of files follows the data.
    """
    rows = one_per_line(rows.select(*STORED_COLUMNS)).hint("rebalance", "kind", "log_date")
    rows.write.mode("overwrite").partitionBy("kind", "log_date").parquet(path)


def _stored(spark: SparkSession, path: str, kind: str, more: str = "") -> DataFrame:
    """The ``kind`` rows of a stored table; ``more`` declares further partition columns."""
    rows = spark.read.schema(STORED_SCHEMA + more).parquet(path).where(F.col("kind") == kind)
    return rows.select(*(EVENT_COLUMNS if kind == "events" else QUARANTINE_COLUMNS), *more.split()[1:2])


def build_event_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``out_dir/lines`` with ``kind=events`` and ``kind=quarantine``, each by ``log_date``; return the events.

    Writing replaces earlier output, so a rerun never duplicates rows.
    """
    path = f"{out_dir or fresh_dir(spark, 'event-table')}/lines"
    lines, files = tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir)
    _store(visible_lines(sorted_out(lines), files, ("log_date",)), path)
    return _stored(spark, path, "events")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`build_event_table` set aside: ``(line_id, file_id, line_no, value, reason)``."""
    return _stored(spark, f"{out_dir}/lines", "quarantine")


# --- incremental runs -------------------------------------------------------


def _manifest(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/manifest"
    return spark.read.parquet(path) if path_exists(spark, path) else None


FILE_ORDER = ("arrived_at", "file_id")


def _after(mark) -> Column:
    """Files that come after ``mark`` in ``(arrived_at, file_id)`` order."""
    return (F.col("arrived_at") > F.lit(mark["arrived_at"])) | (
        (F.col("arrived_at") == F.lit(mark["arrived_at"])) & (F.col("file_id") > F.lit(mark["file_id"]))
    )


def next_run(
    spark: SparkSession,
    files: DataFrame,
    state_dir: str,
    files_per_run: int | None = None,
    until: dt.datetime | None = None,
) -> tuple[int, DataFrame | None]:
    """The next run number and its file list, or ``None`` when no file is pending.

    Pending files are those that no committed run has taken, so a file that is
    listed late is found whatever its arrival time says. With
    ``until`` only those that arrived before it, with ``files_per_run`` at
    most that many (a top-k over two small columns). The run is a range of
    the arrival order, so no file id passes through the driver: only the
    range's upper end does. Its file list is written to
    ``state_dir/staged/ingest_run=N`` (replacing an earlier attempt) and read
    back, so the events and the manifest entry of a run cover the same files
    even while new files are being listed.
    """
    manifest = _manifest(spark, state_dir)
    pending, run = files, 1
    if manifest is not None:
        run = (manifest.agg(F.max("ingest_run")).first()[0] or 0) + 1
        pending = files.join(manifest.select("file_id"), "file_id", "left_anti")
    if until is not None:
        pending = pending.where(F.col("arrived_at") < F.lit(until))
    keys = pending.select(F.struct(*FILE_ORDER).alias("k"))
    if files_per_run is not None:
        keys = keys.orderBy("k").limit(files_per_run)
    mark = keys.agg(F.max("k").alias("m")).first()["m"]
    if mark is None:
        return run, None
    chosen = pending.where(~_after(mark)).select("file_id", "path", "host", "log_date", "arrived_at")
    staged = f"{state_dir}/staged/ingest_run={run}"
    chosen.write.mode("overwrite").parquet(staged)
    return run, spark.read.parquet(staged)


def within_ids(ids: DataFrame) -> Column | None:
    """A condition on ``file_id`` that holds for every id in ``ids`` and few others; ``None`` without ids.

    The span of the ids is cut into :data:`ID_RANGES` slices and each slice
    gives the range from its least to its greatest id. Parquet skips the row
    groups outside all ranges; a join then keeps exactly the wanted files.
    """
    span = ids.agg(F.min("file_id").alias("lo"), F.max("file_id").alias("hi")).first()
    if span["lo"] is None:
        return None
    width = (span["hi"] - span["lo"]) // ID_RANGES + 1
    piece = F.floor((F.col("file_id") - F.lit(span["lo"])) / F.lit(width))
    ranges = ids.groupBy(piece.alias("piece")).agg(F.min("file_id").alias("lo"), F.max("file_id").alias("hi")).collect()
    return reduce(or_, [F.col("file_id").between(r["lo"], r["hi"]) for r in ranges])


def run_lines(spark: SparkSession, tables_dir: str, run_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines a run reads and its visible files' ``(file_id, log_date)``, to be joined on ``file_id``."""
    lines = tables.log_lines(spark, tables_dir).where(within_ids(run_files))
    return lines, run_files.where(~hidden_path("path")).select("file_id", "log_date")


def unlisted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of files missing from ``log_files``.

    Finding those files reads one narrow column; without any, nothing else is read.
    """
    lines, listed = tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir).select("file_id")
    missing = checkpointed(lines.select("file_id").distinct().join(listed, "file_id", "left_anti"))
    within = within_ids(missing)
    return lines.where(F.lit(False) if within is None else within).join(listed, "file_id", "left_anti")


def _run_partition(df: DataFrame, path: str, run: int) -> None:
    """Replace the ``ingest_run=run`` partition of ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{path}/ingest_run={run}")


def ingest_increment(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    files_per_run: int | None = None,
    until: dt.datetime | None = None,
) -> int:
    """Ingest the next files by arrival; returns how many files the run took (0: up to date).

    Lines are parsed before they meet the run's files, so the join carries
    parsed columns; events and quarantined lines come from the same pass.
    With no file pending at all, the lines of unlisted files are stored anew.
    """
    run, run_files = next_run(spark, tables.log_files(spark, tables_dir), state_dir, files_per_run, until)
    if run_files is None:
        if until is None:
            undated = sorted_out(unlisted_lines(spark, tables_dir)).withColumn("log_date", F.lit(None).cast("date"))
            _store(undated, f"{state_dir}/unlisted")
        return 0
    lines, meta = run_lines(spark, tables_dir, run_files)
    _store(sorted_out(lines).join(meta, "file_id"), f"{state_dir}/lines/ingest_run={run}")
    # Commit point: the run becomes visible once its file list is in the manifest.
    _run_partition(
        run_files.select("file_id", "arrived_at", hidden_path("path").alias("skipped")), f"{state_dir}/manifest", run
    )
    return run_files.count()


def arrival_cuts(files: DataFrame, runs: int) -> list[dt.datetime]:
    """Up to ``runs - 1`` arrival times that split the files into about equal runs.

    Approximate quantiles of ``arrived_at``: one small row reaches the
    driver whatever the number of files.
    """
    if runs < 2:
        return []
    fractions = [i / runs for i in range(1, runs)]
    row = files.agg(F.percentile_approx("arrived_at", fractions, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def committed(spark: SparkSession, state_dir: str, kind: str = "events") -> DataFrame:
    """Rows of ``kind`` (``events`` or ``quarantine``) of committed runs and of files not listed yet."""
    manifest = _manifest(spark, state_dir)
    parts = []
    if manifest is not None:
        runs = manifest.select("ingest_run").distinct()
        rows = _stored(spark, f"{state_dir}/lines", kind, ", ingest_run int")
        parts.append(rows.join(runs, "ingest_run", "left_semi").drop("ingest_run"))
    if path_exists(spark, f"{state_dir}/unlisted"):
        rows = _stored(spark, f"{state_dir}/unlisted", kind)
        # A file listed since then is in a run of its own.
        parts.append(rows if manifest is None else rows.join(manifest.select("file_id"), "file_id", "left_anti"))
    columns = EVENT_COLUMNS if kind == "events" else QUARANTINE_COLUMNS
    if not parts:
        return spark.createDataFrame([], STORED_SCHEMA).select(*columns)
    return reduce(DataFrame.unionByName, parts).select(*columns)


def ingest_until_current(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_run: int | None = None,
    cuts: list[dt.datetime] | None = None,
) -> DataFrame:
    """Run increments until every arrived file is ingested; return the committed event table.

    ``cuts`` are arrival times at which runs end (runs never straddle one);
    ``files_per_run`` caps a run's files.
    """
    state_dir = state_dir or fresh_dir(spark, "ingest")
    for until in cuts or []:
        # Without a cap one run takes every file up to its cut, so there is nothing to look for again.
        while ingest_increment(spark, tables_dir, state_dir, files_per_run, until) and files_per_run:
            pass
    while ingest_increment(spark, tables_dir, state_dir, files_per_run):
        pass
    return committed(spark, state_dir)


def incremental_event_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The event table kept current in four arrival-ordered runs, each about a quarter of the files."""
    cuts = arrival_cuts(tables.log_files(spark, tables_dir), 4)
    return ingest_until_current(spark, tables_dir, state_dir, cuts=cuts)


# --- per-day report upserts -------------------------------------------------


ROLLUP_KEYS = ("log_date", "level", "hour", "matches", "inside", "first")
REPORT_SCHEMA = "log_date date, report string, key string, n long, position int"


def _merged_reports(rollups: DataFrame) -> DataFrame:
    """Per-day reports from rollups of disjoint sets of lines."""
    merged = rollups.groupBy(*ROLLUP_KEYS).agg(
        F.sum("n").cast("long").alias("n"), F.max("max_len").cast("long").alias("max_len")
    )
    return suite_reports(merged, ("log_date",))


def upsert_daily_reports(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    files_per_run: int | None = None,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    until: dt.datetime | None = None,
) -> int:
    """One run: take newly arrived files and bring the reports of the dates they touch up to date.

    A line and its copies belong to one file, so the suite rollup of one
    run's files is disjoint from every other run's: rollups merge by adding
    counts and taking maxima. A run therefore reads only its own files
    (see :func:`run_lines`), writes their rollup to
    ``rollups/ingest_run=N`` (replacing it on a retry), merges it with the
    earlier runs' rollups of the same dates and replaces those dates'
    partitions of ``state_dir/reports`` (dynamic partition overwrite), so
    groups that vanished leave no stale rows and other dates are untouched.
    The manifest entry commits the run. One ``state_dir`` serves one set of
    ``pattern``, ``start`` and ``end``. Returns the number of files taken.

    A call that finds no file pending (0: up to date) replaces
    ``state_dir/undated``, the reports of lines without a date, which
    include those of files not listed yet. Read both with :func:`daily_reports`.
    """
    check_bounds(start, end)

    def rollup_of(events: DataFrame) -> DataFrame:
        facts = suite_facts(events, F.col("message").rlike(pattern), inside_interval(start, end), group=("log_date",))
        return suite_rollup(facts, ("log_date",))

    run, run_files = next_run(spark, tables.log_files(spark, tables_dir), state_dir, files_per_run, until)
    if run_files is None:
        if until is None:
            unlisted = parse_lines(unlisted_lines(spark, tables_dir)).withColumn("log_date", F.lit(None).cast("date"))
            undated = rollup_of(unlisted)
            if run > 1:
                stored = spark.read.parquet(f"{state_dir}/rollups").where(
                    (F.col("ingest_run") < run) & F.col("log_date").isNull()
                )
                undated = undated.unionByName(stored.drop("ingest_run"))
            _merged_reports(undated).write.mode("overwrite").parquet(f"{state_dir}/undated")
        return 0
    lines, meta = run_lines(spark, tables_dir, run_files)
    _run_partition(rollup_of(parse_lines(lines).join(meta, "file_id")), f"{state_dir}/rollups", run)
    # Runs are numbered after the last committed one, so every earlier run is committed.
    rollups = spark.read.parquet(f"{state_dir}/rollups").where(F.col("ingest_run") <= run)
    # One row per calendar day the run's files cover: bounded by the calendar, safe to broadcast.
    dates = rollups.where(F.col("ingest_run") == run).select("log_date").distinct()
    (
        _merged_reports(rollups.join(F.broadcast(dates), "log_date", "left_semi"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(f"{state_dir}/reports")
    )
    # Commit point: the run counts as done once its file list is in the manifest.
    _run_partition(run_files.select("file_id", "arrived_at"), f"{state_dir}/manifest", run)
    return run_files.count()


def daily_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """The per-day report table kept by :func:`upsert_daily_reports`: ``(log_date, report, key, n, position)``."""
    parts = [f"{state_dir}/{name}" for name in ("reports", "undated") if path_exists(spark, f"{state_dir}/{name}")]
    tables_ = [spark.read.schema(REPORT_SCHEMA).parquet(path) for path in parts]
    return reduce(DataFrame.unionByName, tables_, spark.createDataFrame([], REPORT_SCHEMA))


def daily_report_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The per-day report table after catching up with every arrival in four runs of about a quarter each."""
    state_dir = state_dir or fresh_dir(spark, "daily-reports")
    for until in [*arrival_cuts(tables.log_files(spark, tables_dir), 4), None]:
        while upsert_daily_reports(spark, tables_dir, state_dir, until=until):
            pass
    return daily_reports(spark, state_dir)
