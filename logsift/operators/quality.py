"""Data-quality checks on delivered lines, files and events.

They measure what the reports silently absorb: re-deliveries, lines that are
not events, impossible times, late or out-of-order lines and missing hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import LOG_GRAMMAR, hour_int, millis_of_day, time_text_of_millis, valid_time
from logsift.sources.collection import hidden_path, one_per_line


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once, over all rows: ``(line_id, file_id, line_no, copies)``.

    Copies are identical, so any copy's file and position serve; the
    aggregation is partial per partition before the shuffle on ``line_id``.
    """
    agg = lines.groupBy("line_id").agg(
        F.first("file_id").alias("file_id"), F.first("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    )
    return agg.where(F.col("copies") > 1)


def rejection_reason(value: str = "value") -> Column:
    """Why a line is no event, coarsely.

    ``blank``: empty or only spaces, tabs and CRs; ``indented``: starts with a
    space or tab (stack frames, shifted records); ``other``: anything else.
    """
    return (
        F.when(F.col(value).rlike(r"^[ \t\r]*$"), F.lit("blank"))
        .when(F.col(value).rlike(r"^[ \t]"), F.lit("indented"))
        .otherwise(F.lit("other"))
    )


def unparsed_lines(collection: DataFrame, grammar: str = LOG_GRAMMAR) -> DataFrame:
    """Collection lines the grammar rejects, with their :func:`rejection_reason`."""
    return collection.where(~F.col("value").rlike(grammar)).select(
        "line_id", "file_id", "line_no", "value", rejection_reason().alias("reason")
    )


def invalid_time_events(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events whose time fits the grammar but is no real time of day: ``(line_id, host, time_text, level)``."""
    rows = events.where(~valid_time()).select("line_id", "host", "time_text", "level")
    return one_per_line(rows) if dedupe else rows


def file_ingest_audit(lines: DataFrame, files: DataFrame, grammar: str = LOG_GRAMMAR) -> DataFrame:
    """Per listed file: rows, distinct lines, events, invalid times and the valid time range.

    Lines are first reduced to one row per line carrying its copy count
    (copies are identical, so their parsed attributes are part of the
    grouping key), then summed per file. Valid times are aggregated as
    milliseconds of the day, so both steps are hash aggregations that
    combine partially before shuffling. Empty and hidden files appear with
    zero counts.
    """
    time_text = F.regexp_extract("value", grammar, 1)
    is_event = F.col("value").rlike(grammar)
    good = is_event & valid_time(time_text)
    per_line = (
        lines.select(
            "file_id",
            "line_id",
            is_event.alias("is_event"),
            (is_event & ~valid_time(time_text)).alias("bad_time"),
            F.when(good, millis_of_day(time_text)).alias("ms"),
        )
        .groupBy("file_id", "line_id", "is_event", "bad_time", "ms")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_event").cast("long").alias("n_events"),
        F.count_if("bad_time").cast("long").alias("n_invalid_time"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )
    out = files.select("file_id", "path", hidden_path("path").alias("skipped")).join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        "path",
        "skipped",
        *[F.coalesce(c, zero).alias(c) for c in ("n_rows", "n_lines", "n_events", "n_invalid_time")],
        F.when(F.col("first_ms").isNotNull(), time_text_of_millis("first_ms")).alias("first_time"),
        F.when(F.col("last_ms").isNotNull(), time_text_of_millis("last_ms")).alias("last_time"),
    )


def out_of_order_lines(events: DataFrame, chunk_lines: int = 65_536, dedupe: bool = True) -> DataFrame:
    """Events written earlier in the day than an event above them in the same file.

    ``prev_max`` is the greatest valid time of the file's events with a
    smaller ``line_no``. A running maximum per file would put a whole file in
    one task, so files are cut into chunks of ``chunk_lines`` line numbers:
    each chunk's maximum is carried forward over the (few) chunk rows, and
    the running maximum inside a chunk starts from that carry. Times are
    compared as milliseconds of the day (valid times only), so the chunk
    maxima are a hash aggregation.
    """
    rows = events.where(valid_time()).select("line_id", "file_id", "line_no", "time_text")
    if dedupe:
        rows = one_per_line(rows)
    rows = rows.withColumn("chunk", F.floor(F.col("line_no") / chunk_lines)).withColumn("ms", millis_of_day())
    chunk_max = rows.groupBy("file_id", "chunk").agg(F.max("ms").alias("chunk_max"))
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("file_id", "chunk", F.max("chunk_max").over(before).alias("carry"))
    within = Window.partitionBy("file_id", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    scored = rows.join(carry, ["file_id", "chunk"], "left").withColumn(
        "prev_ms", F.greatest(F.col("carry"), F.max("ms").over(within))
    )
    return scored.where(F.col("ms") < F.col("prev_ms")).select(
        "line_id", "file_id", "line_no", "time_text", time_text_of_millis("prev_ms").alias("prev_max")
    )


def late_arrivals(events: DataFrame, max_delay_hours: float = 24, dedupe: bool = True) -> DataFrame:
    """Events received more than ``max_delay_hours`` after the moment they were logged.

    ``log_time`` is the file's log date at the line's time of day;
    ``(line_id, host, log_time, received_at, delay_seconds)``.
    """
    picked = events.where(valid_time() & F.col("log_date").isNotNull() & F.col("received_at").isNotNull())
    log_time = F.to_timestamp_ntz(
        F.concat_ws(" ", F.col("log_date").cast("string"), F.col("time_text")), F.lit("yyyy-MM-dd HH:mm:ss.SSS")
    )
    received = F.col("received_at").cast("timestamp_ntz")
    rows = picked.select("line_id", "host", log_time.alias("log_time"), received.alias("received_at"))
    delay = (F.timestamp_diff("MICROSECOND", F.col("log_time"), F.col("received_at")) / F.lit(1_000_000.0)).cast(
        "double"
    )
    rows = rows.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > F.lit(max_delay_hours * 3600.0))
    return one_per_line(rows) if dedupe else rows


def late_file_dates(files: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Log dates that received files more than ``max_delay_hours`` after the day ended.

    ``(log_date, n_late, last_arrival)``; hidden files and undated files are left out.
    """
    day_end = F.col("log_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    deadline = day_end + F.make_dt_interval(secs=F.lit(float(max_delay_hours) * 3600.0))
    late = files.where(
        F.col("log_date").isNotNull()
        & ~hidden_path("path")
        & (F.col("arrived_at").cast("timestamp_ntz") > deadline)
    )
    return late.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_late"), F.max(F.col("arrived_at").cast("timestamp_ntz")).alias("last_arrival")
    )


def host_day_hours(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid-time events with a log date, counted per ``(host, log_date, hour)``."""
    rows = events.where(valid_time() & F.col("log_date").isNotNull()).select(
        "line_id", "host", "log_date", hour_int().alias("hour")
    )
    if dedupe:
        rows = one_per_line(rows)
    return rows.groupBy("host", "log_date", "hour").agg(F.count(F.lit(1)).alias("n"))


def hour_grid(host_days: DataFrame) -> DataFrame:
    """Every hour 0-23 of each ``(host, log_date)``, generated per row (no join)."""
    return host_days.select("host", "log_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def missing_hours_per_host_day(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Hours 0-23 without events for each host on each log date it logged: ``(host, log_date, hour)``."""
    counts = host_day_hours(events, dedupe)
    grid = hour_grid(counts.select("host", "log_date").distinct())
    return grid.join(counts, ["host", "log_date", "hour"], "left_anti")


def hourly_count_anomalies(events: DataFrame, min_z: float = 2.5, dedupe: bool = True) -> DataFrame:
    """Host-day-hours whose event count is far from that host's usual count for the hour.

    For each host and hour, mean and population standard deviation run over
    the host's days (zero counts included); rows with ``sd > 0`` and
    ``|z| >= min_z`` are returned as ``(host, log_date, hour, n, mean, sd, z)``.
    The window per (host, hour) holds one row per day, never events.
    """
    counts = host_day_hours(events, dedupe)
    grid = hour_grid(counts.select("host", "log_date").distinct())
    full = grid.join(counts, ["host", "log_date", "hour"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0).cast("long"))
    )
    w = Window.partitionBy("host", "hour")
    stats = full.select(
        "host",
        "log_date",
        "hour",
        "n",
        F.avg("n").over(w).cast("double").alias("mean"),
        F.stddev_pop("n").over(w).cast("double").alias("sd"),
    )
    scored = stats.where(F.col("sd") > 0).withColumn("z", ((F.col("n") - F.col("mean")) / F.col("sd")).cast("double"))
    return scored.where(F.abs("z") >= min_z)


# Milliseconds of the day fit in 27 bits, so a gap and its start pack into one long.
_MS_BITS = 27
_MS_MASK = (1 << _MS_BITS) - 1


def host_silence_gaps(events: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per host and log date, the longest stretch between two consecutive valid-time events.

    ``(host, log_date, gap_ms, gap_start, gap_end)``; the earliest such gap
    on ties, host-days with fewer than two distinct times are absent and
    lines without a date are left out. One window per host-day would put a
    busy host's whole day in one task, so gaps are found in two parts: within
    buckets of ``bucket_ms`` (a window per host, day and bucket, bounded by
    the event rate) and between consecutive non-empty buckets (their minimum
    and maximum, at most ``86,400,000 / bucket_ms`` rows per host-day). Each
    gap and its start are packed into one long whose maximum is the longest,
    earliest gap, so the final step is a hash aggregation. Copies of a line
    add gaps of zero only, so no de-duplication is needed.
    """
    if bucket_ms < 1:
        raise ValueError("bucket_ms must be a positive number of milliseconds")
    rows = events.where(valid_time() & F.col("log_date").isNotNull()).select(
        "host", "log_date", millis_of_day().alias("ms")
    )
    rows = rows.withColumn("bucket", F.floor(F.col("ms") / F.lit(bucket_ms)))
    within = Window.partitionBy("host", "log_date", "bucket").orderBy("ms")
    inner = rows.select("host", "log_date", F.lag("ms").over(within).alias("start"), F.col("ms").alias("end"))
    spans = rows.groupBy("host", "log_date", "bucket").agg(F.min("ms").alias("lo"), F.max("ms").alias("hi"))
    between = Window.partitionBy("host", "log_date").orderBy("bucket")
    across = spans.select("host", "log_date", F.lag("hi").over(between).alias("start"), F.col("lo").alias("end"))
    gaps = inner.unionByName(across).where(F.col("start").isNotNull())
    packed = (F.col("end") - F.col("start")) * F.lit(1 << _MS_BITS) + (F.lit(_MS_MASK) - F.col("start"))
    best = gaps.groupBy("host", "log_date").agg(F.max(packed).alias("k"))
    gap = F.shiftright("k", _MS_BITS)
    start = F.lit(_MS_MASK) - F.col("k").bitwiseAND(F.lit(_MS_MASK))
    return best.where(gap > 0).select(
        "host",
        "log_date",
        gap.cast("long").alias("gap_ms"),
        time_text_of_millis(start).alias("gap_start"),
        time_text_of_millis(start + gap).alias("gap_end"),
    )
