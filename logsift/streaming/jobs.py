"""Structured Streaming jobs over log lines as they arrive.

Lines are read as a stream of Parquet files (``log_lines*.parquet`` in a
source folder), in any order and any batches. Every job follows one pattern:

* per-row work (file attributes by a stream-static join, parsing, filters)
  happens first and narrows rows to the columns the job needs;
* ``dropDuplicates(["line_id"])`` keeps one row per line in the state store,
  so a re-delivered line counts once, also across restarts;
* a streaming aggregation in *update* mode emits only the groups a batch
  changed, and ``foreachBatch`` writes them to ``updates/batch_id=N``. A
  replayed batch overwrites its own folder, so the sink is exactly-once; the
  current result is the latest row per key.

Progress lives in the checkpoint folder; stopping and restarting a query
with the same checkpoint resumes after the last committed batch. For large
state, run with the RocksDB state store provider (see ``logsift.session``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.grammar import LOG_GRAMMAR, hour_int, minute_text, valid_time
from logsift.operators.events import parse_lines
from logsift.operators.suite import suite_facts, suite_reports, write_suite
from logsift.plans.ingest import EVENT_SCHEMA
from logsift.session import fresh_dir, path_exists
from logsift.sources import tables
from logsift.sources.collection import one_per_line, visible_lines

LOG_LINES_SCHEMA = tables.SCHEMAS["log_lines"]


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the ``log_lines*.parquet`` files appearing in ``source_dir``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("pathGlobFilter", "log_lines*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def write_updates(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    after_batch: Callable[[int], None] | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start ``df`` writing each micro-batch to ``out_dir/updates/batch_id=N``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def latest(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key among the written updates (empty before the first batch)."""
    path = f"{out_dir}/updates"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _events(stream: DataFrame, files: DataFrame, file_columns: tuple[str, ...] = ()) -> DataFrame:
    """Events of the streamed lines; parsed before the file join, so the join moves no raw text."""
    return visible_lines(parse_lines(stream), files, file_columns)


# --- the jobs ----------------------------------------------------------------


def start_level_counts(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Events per level, updated after each batch."""
    ev = _events(stream, files).select("line_id", "level").dropDuplicates(["line_id"])
    return write_updates(ev.groupBy("level").agg(F.count(F.lit(1)).alias("n")), out_dir, checkpoint, trigger)


def start_hourly_counts_by_day(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Events per log date, hour and level; late lines update hours already emitted."""
    ev = _events(stream, files, ("log_date",)).where(valid_time() & F.col("log_date").isNotNull())
    rows = ev.select("line_id", "log_date", hour_int().alias("hour"), "level").dropDuplicates(["line_id"])
    agg = rows.groupBy("log_date", "hour", "level").agg(F.count(F.lit(1)).alias("n"))
    return write_updates(agg, out_dir, checkpoint, trigger)


def start_error_alerts(
    stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str, threshold: int = 5, trigger=None
):
    """ERROR events per host, log date and minute; a key is alerted once, when it reaches ``threshold``.

    Updated counts go to ``updates/``; keys crossing the threshold for the
    first time go to ``alerts/batch_id=N`` (idempotent on replay).
    """
    spark = stream.sparkSession
    ev = _events(stream, files, ("log_date",)).where((F.col("level") == "ERROR") & valid_time())
    rows = ev.select("line_id", "host", "log_date", minute_text().alias("minute")).dropDuplicates(["line_id"])
    agg = rows.groupBy("host", "log_date", "minute").agg(F.count(F.lit(1)).alias("n"))
    keys = ["host", "log_date", "minute"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        hot = batch.where(F.col("n") >= threshold).select(*keys, "n")
        alerts = f"{out_dir}/alerts"
        if path_exists(spark, alerts):
            earlier = spark.read.parquet(alerts).where(F.col("batch_id") < batch_id).select(*keys)
            hot = hot.join(earlier, [hot[k].eqNullSafe(earlier[k]) for k in keys], "left_anti")
        hot.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_dedup_lines(stream: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Every line once, hidden files included, appended batch by batch."""
    rows = stream.select("line_id", "file_id", "line_no", "value").dropDuplicates(["line_id"])
    return write_updates(rows, out_dir, checkpoint, trigger, output_mode="append")


def start_event_ingest(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Events appended to ``events/``, other collection lines to ``quarantine/``, each line once."""
    from logsift.operators.quality import unparsed_lines

    coll = visible_lines(stream, files, ("log_date",)).dropDuplicates(["line_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        parse_lines(batch.select("line_id", "file_id", "host", "log_date", "line_no", "value")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/events/batch_id={batch_id}")
        unparsed_lines(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    writer = coll.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_ingest_health(stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Per hour of arrival: lines received and how many failed to parse."""
    coll = visible_lines(stream, files).where(F.col("received_at").isNotNull())
    rows = coll.select(
        "line_id",
        F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start"),
        (~F.col("value").rlike(LOG_GRAMMAR)).alias("unparsed"),
    ).dropDuplicates(["line_id"])
    agg = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("unparsed").cast("long").alias("n_unparsed")
    )
    return write_updates(agg, out_dir, checkpoint, trigger)


def start_host_last_seen(stream: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Per host: the latest receipt time and the number of distinct lines, all files included."""
    rows = stream.where(F.col("received_at").isNotNull()).select("line_id", "host", "received_at")
    agg = rows.dropDuplicates(["line_id"]).groupBy("host").agg(
        F.max("received_at").alias("last_received_at"), F.count(F.lit(1)).alias("n_lines")
    )
    return write_updates(agg, out_dir, checkpoint, trigger)


def start_report_suite(
    stream: DataFrame,
    files: DataFrame,
    out_dir: str,
    checkpoint: str,
    pattern: str,
    start: str,
    end: str,
    trigger=None,
):
    """The suite's rollup maintained as a streaming aggregation; report folders rewritten after each batch."""
    from logsift.functions.grammar import inside_interval

    spark = stream.sparkSession
    facts = suite_facts(_events(stream, files), F.col("message").rlike(pattern), inside_interval(start, end))
    agg = facts.groupBy("level", "hour", "matches", "inside", "first").agg(
        F.count(F.lit(1)).alias("n"), F.max("logger_len").alias("max_len")
    )

    def refresh(batch_id: int) -> None:
        # Each batch writes a new version of the report folders; a replayed
        # batch finds its version already written.
        reports_dir = f"{out_dir}/reports/batch_id={batch_id}"
        if not path_exists(spark, reports_dir):
            write_suite(suite_reports(latest(spark, out_dir, ROLLUP_KEYS, ROLLUP_SCHEMA)), reports_dir)

    return write_updates(agg, out_dir, checkpoint, trigger, after_batch=refresh)


ROLLUP_KEYS = ("level", "hour", "matches", "inside", "first")
ROLLUP_SCHEMA = "level string, hour string, matches boolean, inside boolean, first boolean, n long, max_len long"


def start_windowed_counts(
    stream: DataFrame, files: DataFrame, out_dir: str, checkpoint: str, delay: str = "2 hours", trigger=None
):
    """Events by arrival, counted once and only while they are less than ``delay`` behind the latest arrival.

    Spark's watermark on ``received_at`` drops later ones and lets the state forget line ids
    that are out of its reach. Counted lines go to ``updates/``, for :func:`windowed_counts` and :func:`late_lines`.
    """
    ev = _events(stream, files).where(F.col("received_at").isNotNull()).select("line_id", "level", "received_at")
    # A watermark needs an instant; reading the time as UTC keeps it free of clock changes.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at"))
    counted = ev.withColumn("moment", F.timestamp_micros(micros)).withWatermark("moment", delay)
    counted = counted.dropDuplicatesWithinWatermark(["line_id"]).drop("moment")
    return write_updates(counted, out_dir, checkpoint, trigger, output_mode="append")


COUNTED_SCHEMA = "line_id long, level string, received_at timestamp_ntz"


def _counted(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/updates"
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COUNTED_SCHEMA)


def windowed_counts(spark: SparkSession, out_dir: str, window: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Counted events per arrival window: ``(window_start, window_end, level, n, final)``.

    A window is final once it ends ``delay`` or more before the latest arrival, as no line can join it then.
    """
    rows = _counted(spark, out_dir)
    latest_arrival = rows.agg(F.max("received_at")).first()[0]
    reached = F.lit(latest_arrival).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")
    counts = rows.groupBy(F.window("received_at", window).alias("w"), "level").agg(F.count(F.lit(1)).alias("n"))
    start, end = F.col("w.start"), F.col("w.end")
    return counts.select(start.alias("window_start"), end.alias("window_end"), "level", "n", (end <= reached).alias("final"))


def late_lines(lines: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """The events among ``lines``, all that a stream delivered, that came too late to be counted: ``(line_id, level, received_at)``."""
    ev = _events(lines, files).where(F.col("received_at").isNotNull()).select("line_id", "level", "received_at")
    return one_per_line(ev.join(_counted(lines.sparkSession, out_dir), "line_id", "left_anti"))


def start_delivery_sessions(stream: DataFrame, out_dir: str, checkpoint: str, max_silence_minutes: int = 120, trigger=None):
    """Each host's stretches of deliveries without a longer silence, all of them anew after every batch.

    The state holds one row per stretch, not per line. A late line may join two stretches, and a copy changes nothing.
    """
    lines = stream.where(F.col("received_at").isNotNull()).select("host", "received_at")
    stretch = F.session_window("received_at", f"{max_silence_minutes} minutes").alias("stretch")
    sessions = lines.groupBy("host", stretch).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return write_updates(sessions.select("host", "first", "last"), out_dir, checkpoint, trigger, output_mode="complete")


def silent_hosts(spark: SparkSession, out_dir: str, max_silence_minutes: int = 120) -> DataFrame:
    """Silences as known after the last batch: ``(host, silent_since, resumed_at)``; ``resumed_at`` is null while one lasts."""
    path = f"{out_dir}/updates"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "host string, silent_since timestamp_ntz, resumed_at timestamp_ntz")
    rows = spark.read.parquet(path)
    newest = rows.agg(F.max("batch_id"), F.max("last")).first()
    rows = rows.where(F.col("batch_id") == newest[0])
    resumed = F.lead("first").over(Window.partitionBy("host").orderBy("first"))
    limit = F.lit(newest[1]).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(max_silence_minutes)} MINUTES")
    rows = rows.select("host", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    return rows.where(F.col("resumed_at").isNotNull() | (F.col("silent_since") < limit))


# --- whole runs over a tables folder -------------------------------------------


def _run(spark: SparkSession, tables_dir: str, purpose: str, start_fn, *args, **kwargs):
    out_dir = fresh_dir(spark, purpose)
    query = start_fn(*args, out_dir=out_dir, checkpoint=f"{out_dir}/_checkpoint", **kwargs)
    query.awaitTermination()
    return out_dir


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.log_files(spark, tables_dir)


def stream_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts after streaming every available line."""
    out = _run(spark, tables_dir, "stream-levels", start_level_counts, line_stream(spark, tables_dir), _files(spark, tables_dir))
    return latest(spark, out, ["level"], "level string, n long")


def stream_hourly_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(
        spark, tables_dir, "stream-hourly", start_hourly_counts_by_day, line_stream(spark, tables_dir), _files(spark, tables_dir)
    )
    return latest(spark, out, ["log_date", "hour", "level"], "log_date date, hour int, level string, n long")


def stream_error_alerts(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    out = _run(
        spark,
        tables_dir,
        "stream-alerts",
        start_error_alerts,
        line_stream(spark, tables_dir),
        _files(spark, tables_dir),
        threshold=threshold,
    )
    counts = latest(spark, out, ["host", "log_date", "minute"], "host string, log_date date, minute string, n long")
    return counts.where(F.col("n") >= threshold)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream-dedup", start_dedup_lines, line_stream(spark, tables_dir))
    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], "line_id long, file_id long, line_no long, value string")
    return spark.read.parquet(f"{out}/updates").drop("batch_id")


def stream_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream-ingest", start_event_ingest, line_stream(spark, tables_dir), _files(spark, tables_dir))
    cols = ["line_id", "file_id", "host", "log_date", "line_no", "time_text", "thread", "level", "logger", "message"]
    if not path_exists(spark, f"{out}/events"):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.parquet(f"{out}/events").select(*cols)


def stream_ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream-health", start_ingest_health, line_stream(spark, tables_dir), _files(spark, tables_dir))
    rows = latest(spark, out, ["window_start"], "window_start timestamp_ntz, n_lines long, n_unparsed long")
    return rows.withColumn("unparsed_share", (F.col("n_unparsed") / F.col("n_lines")).cast("double"))


def stream_host_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "stream-hosts", start_host_last_seen, line_stream(spark, tables_dir))
    return latest(spark, out, ["host"], "host string, last_received_at timestamp_ntz, n_lines long")


def stream_report_suite(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = r"[\w]+",
    start: str = "19:55:33.412",
    end: str = "23:50:06.281",
) -> DataFrame:
    out = _run(
        spark,
        tables_dir,
        "stream-suite",
        start_report_suite,
        line_stream(spark, tables_dir),
        _files(spark, tables_dir),
        pattern=pattern,
        start=start,
        end=end,
    )
    return suite_reports(latest(spark, out, list(ROLLUP_KEYS), ROLLUP_SCHEMA))


def stream_silent_hosts(spark: SparkSession, tables_dir: str, max_silence_minutes: int = 120) -> DataFrame:
    """Times in which a host delivered no lines, after streaming every available line."""
    stream = line_stream(spark, tables_dir)
    out = _run(spark, tables_dir, "stream-silences", start_delivery_sessions, stream, max_silence_minutes=max_silence_minutes)
    return silent_hosts(spark, out, max_silence_minutes)
