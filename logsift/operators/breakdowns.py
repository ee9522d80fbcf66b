"""Event counts broken down by host, day, hour, logger and thread.

Inputs are events with one row per delivered copy, as from
:func:`logsift.operators.events.events_of` (with ``log_date`` where a
breakdown is by day). Each breakdown narrows rows to its keys, removes
copies by ``line_id`` and aggregates with Spark's partial-plus-final hash
aggregation, so a hot host or level is combined map-side before any shuffle.
Rankings and shares are computed on the small aggregates, never on events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import DEFAULT_PATTERN, char_length, hour_int, hour_text, minute_text, valid_time
from logsift.session import stored
from logsift.sources.collection import one_per_line


def _narrow(events: DataFrame, *cols, dedupe: bool = True) -> DataFrame:
    df = events.select("line_id", *cols)
    return one_per_line(df) if dedupe else df


def level_counts_by_day(events: DataFrame, pattern: str = DEFAULT_PATTERN, dedupe: bool = True) -> DataFrame:
    """Events per ``log_date`` and level, and how many match ``pattern``.

    ``(log_date, level, n, n_matching)``; null dates form one group.
    """
    rows = _narrow(events, "log_date", "level", F.col("message").rlike(pattern).alias("hit"), dedupe=dedupe)
    return rows.groupBy("log_date", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").cast("long").alias("n_matching")
    )


def level_counts_by_host(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per host and level with the level's share of the host: ``(host, level, n, share)``."""
    counts = _narrow(events, "host", "level", dedupe=dedupe).groupBy("host", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("host"))
    return counts.select("host", "level", "n", (F.col("n") / total).cast("double").alias("share"))


def level_counts_by_service(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per service and level with the level's share of the service: ``(service, level, n, share)``.

    ``events`` carries ``service`` from its file; lines of files missing
    from ``log_files`` form the null service.
    """
    counts = _narrow(events, "service", "level", dedupe=dedupe).groupBy("service", "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("service"))
    return counts.select("service", "level", "n", (F.col("n") / total).cast("double").alias("share"))


def hourly_counts_by_host_day(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per host, log date, hour (int) and level, valid times only."""
    rows = _narrow(
        events.where(valid_time()), "host", "log_date", hour_int().alias("hour"), "level", dedupe=dedupe
    )
    return rows.groupBy("host", "log_date", "hour", "level").agg(F.count(F.lit(1)).alias("n"))


def logger_level_counts(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per logger and level, with the longest message: ``(logger, level, n, max_message_len)``."""
    rows = _narrow(events, "logger", "level", char_length("message").alias("len"), dedupe=dedupe)
    return rows.groupBy("logger", "level").agg(
        F.count(F.lit(1)).alias("n"), F.max("len").cast("long").alias("max_message_len")
    )


def thread_level_counts(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per thread text (empty included) and level: ``(thread, level, n)``."""
    rows = _narrow(events, "thread", "level", dedupe=dedupe)
    return rows.groupBy("thread", "level").agg(F.count(F.lit(1)).alias("n"))


def top_by_count(counts: DataFrame, k: int, key: str) -> DataFrame:
    """Rows of ``counts`` whose rank by ``n`` (1 + number of larger) is at most ``k``.

    Ties at the boundary are all kept. The rank filter sits directly on the
    window, so Spark plans a group limit before the single-partition
    exchange: each partition forwards only its own top rows and ties.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n"))))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int").alias("rank"), key, "n")


def top_error_loggers(events: DataFrame, k: int = 10, dedupe: bool = True) -> DataFrame:
    """The loggers with the most ERROR events: ``(rank, logger, n)``, ties at the boundary kept."""
    rows = _narrow(events.where(F.col("level") == "ERROR"), "logger", dedupe=dedupe)
    counts = rows.groupBy("logger").agg(F.count(F.lit(1)).alias("n"))
    return top_by_count(counts, k, "logger")


def hourly_error_share(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per hour text, all events and the ERROR share: ``(hour, n_events, n_error, error_share)``."""
    rows = _narrow(events, hour_text().alias("hour"), "level", dedupe=dedupe)
    agg = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("level") == "ERROR").cast("long").alias("n_error")
    )
    return agg.withColumn("error_share", (F.col("n_error") / F.col("n_events")).cast("double"))


def busiest_hour_per_host(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """For each host, the hour(s) of day with the most valid-time events: ``(host, hour, n)``."""
    rows = _narrow(events.where(valid_time()), "host", hour_int().alias("hour"), dedupe=dedupe)
    counts = rows.groupBy("host", "hour").agg(F.count(F.lit(1)).alias("n"))
    top = F.max("n").over(Window.partitionBy("host"))
    return counts.withColumn("_top", top).where(F.col("n") == F.col("_top")).drop("_top")


def error_burst_minutes(events: DataFrame, threshold: int = 5, dedupe: bool = True) -> DataFrame:
    """Minutes in which a host logged at least ``threshold`` ERROR events on one log date.

    ``(host, log_date, minute, n)``; null dates form one group; valid times only.
    """
    picked = events.where((F.col("level") == "ERROR") & valid_time())
    rows = _narrow(picked, "host", "log_date", minute_text().alias("minute"), dedupe=dedupe)
    counts = rows.groupBy("host", "log_date", "minute").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= threshold)


def logger_prefixes(logger) -> F.Column:
    """Distinct package prefixes of a logger name: the text before each '.', plus the whole name."""
    parts = F.split(logger, r"\.", -1)
    n = F.size(parts)
    before_dots = F.when(
        n > 1, F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "."))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(before_dots, F.array(F.col(logger) if isinstance(logger, str) else logger)))


def logger_prefix_rollup(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per logger prefix and level, each event once per distinct prefix.

    Counts are first aggregated per full logger name, and only those few rows
    are expanded into prefixes, so the expansion never touches events.
    """
    per_logger = _narrow(events, "logger", "level", dedupe=dedupe).groupBy("logger", "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    expanded = per_logger.select(F.explode(logger_prefixes("logger")).alias("prefix"), "level", "n")
    return expanded.groupBy("prefix", "level").agg(F.sum("n").cast("long").alias("n"))


def level_hour_cube(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Counts for every (level, hour text), each level, each hour and in total.

    Null marks a subtotal. The cube runs over the (level, hour) aggregate,
    not over events, so its four-fold expansion stays small.
    """
    base = _narrow(events, "level", hour_text().alias("hour"), dedupe=dedupe).groupBy("level", "hour").agg(
        F.count(F.lit(1)).alias("n")
    )
    return base.cube("level", "hour").agg(F.sum("n").cast("long").alias("n"))


def message_length_histogram(events: DataFrame, width: int = 100, dedupe: bool = True) -> DataFrame:
    """Events per level and message-length bucket of ``width`` code points: ``(level, bucket, n)``."""
    length = char_length("message")
    rows = _narrow(events, "level", (F.floor(length / width) * width).cast("long").alias("bucket"), dedupe=dedupe)
    return rows.groupBy("level", "bucket").agg(F.count(F.lit(1)).alias("n"))


def top_longest_messages(events: DataFrame, k: int = 5, dedupe: bool = True) -> DataFrame:
    """Per level, the events with the ``k`` longest messages, ties kept: ``(level, rank, line_id, message_len)``.

    A line of rank ``k`` or better has one of the ``k`` greatest lengths of
    its level. Those lengths come from an aggregation over ``(level, length)``
    and hold at most ``k`` rows per level, so they are broadcast and pick the
    candidates. Lines are read once: both steps read the stored ids, levels and lengths. Ranks follow from the number of
    candidates per length, so events are never gathered by level, even when
    a whole level ties.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = ["level", "message_len"]
    rows = stored(events.select("line_id", "level", char_length("message").alias("message_len")), "message-lengths")
    w = Window.partitionBy("level").orderBy(F.desc("message_len"))
    lengths = rows.select(*keys).distinct().withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= k)
    candidates = rows.join(F.broadcast(lengths), keys, "left_semi")
    if dedupe:
        candidates = one_per_line(candidates)
    longer = F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, (longer + 1).cast("int").alias("rank"))
    ranked = candidates.join(F.broadcast(ranks.where(F.col("rank") <= k)), keys)
    return ranked.select("level", "rank", "line_id", "message_len")


def daily_error_trend(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """ERROR events per log date and the change from the previous logged date.

    ``(log_date, n_events, n_error, prev_n_error, change)``; lines without a date are left out.
    """
    rows = _narrow(events.where(F.col("log_date").isNotNull()), "log_date", "level", dedupe=dedupe)
    daily = rows.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("level") == "ERROR").cast("long").alias("n_error")
    )
    prev = F.lag("n_error").over(Window.orderBy("log_date"))
    return daily.withColumn("prev_n_error", prev).withColumn("change", F.col("n_error") - F.col("prev_n_error"))


def sampled_lines(events: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """``k`` events of each host and level, or all if there are fewer: ``(line_id, host, level, value)``.

    Those with the least SHA-256 of ``seed:line_id`` are taken, so other input never changes a group's
    sample. ``events`` keep the text of their line as ``value``. Each task passes on no more than its own
    ``k`` per group, and copies of a line share one rank.
    """
    draw = F.sha2(F.concat_ws(":", F.lit(int(seed)).cast("string"), F.col("line_id").cast("string")), 256)
    least = F.dense_rank().over(Window.partitionBy("host", "level").orderBy("draw"))
    rows = events.select("line_id", "host", "level", "value", draw.alias("draw")).withColumn("rank", least)
    return one_per_line(rows.where(F.col("rank") <= k).select("line_id", "host", "level", "value"))
