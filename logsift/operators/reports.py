"""The standard reports and their documented variants.

All take ``events`` as produced by :func:`logsift.operators.events.events_of`
(one row per delivered copy) and de-duplicate lines only after narrowing to
the columns they need. Pass ``dedupe=False`` for an event table that already
holds one row per line. Counts are 64-bit and groups without rows are absent.

* ``level_counts`` (job3): events per level.
* ``level_counts_in_interval`` (job1): matching events per level inside an interval.
* ``hourly_counts`` (job2): matching events per hour text, all levels.
* ``rank_hours`` (job2a): hourly counts ordered by count, descending.
* ``max_logger_length`` (job4): per level, the longest logger among matching events.
* ``rank_error_hours``, ``max_message_length``, ``level_distribution``,
  ``longest_match_messages``: variants measuring ERROR hours, message
  lengths, several time buckets and the longest pattern instances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import (
    DEFAULT_END,
    DEFAULT_PATTERN,
    DEFAULT_START,
    check_bounds,
    hour_text,
    inside_interval,
    longest_match_length,
    match_count,
    millis_of_day,
    nonspace_length,
    valid_time,
)
from logsift.session import stored
from logsift.sources.collection import one_per_line


def _count_lines(df: DataFrame, keys: Sequence[str | Column], dedupe: bool) -> DataFrame:
    """Lines per group; ``df`` must hold ``line_id`` and the key columns."""
    narrow = df.select("line_id", *keys)
    if dedupe:
        narrow = one_per_line(narrow)
    names = [k if isinstance(k, str) else narrow.columns[i + 1] for i, k in enumerate(keys)]
    return narrow.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))


def level_counts(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events per level, with no pattern or time filter: ``(level, n)``."""
    return _count_lines(events, ["level"], dedupe)


def level_counts_in_interval(
    events: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    dedupe: bool = True,
) -> DataFrame:
    """Matching events per level strictly inside ``(start, end)``: ``(level, n)``.

    Bounds are compared as text, which orders valid fixed-width times
    correctly; invalid times never count and ``start >= end`` gives no rows.
    """
    check_bounds(start, end)
    picked = events.where(inside_interval(start, end) & F.col("message").rlike(pattern))
    return _count_lines(picked, ["level"], dedupe)


def level_counts_wrapping(
    events: DataFrame, pattern: str = DEFAULT_PATTERN, start: str = "22:00:00.000", end: str = "06:00:00.000"
) -> DataFrame:
    """Like :func:`level_counts_in_interval`, but ``start > end`` means an interval that runs past midnight."""
    if start <= end:
        return level_counts_in_interval(events, pattern, start, end)
    check_bounds(start, end)
    time = F.col("time_text")
    inside = valid_time() & ((time > start) | (time < end))
    return _count_lines(events.where(inside & F.col("message").rlike(pattern)), ["level"], True)


def hourly_counts(events: DataFrame, pattern: str = DEFAULT_PATTERN, dedupe: bool = True) -> DataFrame:
    """Matching events per hour text (``'07'``, ``'27'``), all levels: ``(hour, n)``.

    The hour is the time's text before its first colon.
    """
    hour = F.substring_index("time_text", ":", 1).alias("hour")
    picked = events.where(F.col("message").rlike(pattern)).select("line_id", hour)
    return _count_lines(picked, ["hour"], dedupe)


def rank_hours(hourly: DataFrame, key: str = "hour") -> DataFrame:
    """Rank a ``(hour, n)`` report by ``n`` descending, ties by hour ascending.

    Adds ``position`` 1..; every row and tie is kept. The input is an
    aggregate bounded by the number of hour texts, so the global window is small.
    """
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return hourly.select(F.row_number().over(w).cast("int").alias("position"), key, "n")


def max_logger_length(events: DataFrame, pattern: str = DEFAULT_PATTERN, field: str = "logger") -> DataFrame:
    """Per level, the greatest ``field`` length without U+0020 spaces among matching events.

    A maximum is the same with or without re-delivered copies, so no
    de-duplication shuffle is needed: one partial-plus-final aggregation.
    """
    picked = events.where(F.col("message").rlike(pattern))
    return picked.groupBy("level").agg(F.max(nonspace_length(field)).cast("long").alias("max_len"))


def order_report(report: DataFrame, key: str = "level", isolate: Sequence[str] = ("INFO",)) -> DataFrame:
    """Put report rows in delivered order: keys in ``isolate`` last, others ascending.

    Adds ``position`` 1..; for an hourly report pass ``isolate=()``.
    """
    flag = F.col(key).isin(*isolate) if isolate else F.lit(False)
    w = Window.orderBy(flag.asc(), F.col(key).asc())
    return report.select(F.row_number().over(w).cast("int").alias("position"), *report.columns)


def rank_error_hours(
    events: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    levels: Sequence[str] = ("ERROR",),
    start: str | None = None,
    end: str | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Hours ordered by their number of matching events of ``levels``: ``(position, hour, n)``.

    With bounds, only events strictly inside them count.
    """
    picked = events.where(F.col("level").isin(*levels) & F.col("message").rlike(pattern))
    if start is not None or end is not None:
        check_bounds(start, end)
        picked = picked.where(inside_interval(start, end))
    return rank_hours(_count_lines(picked.select("line_id", hour_text().alias("hour")), ["hour"], dedupe))


def max_message_length(events: DataFrame, pattern: str = DEFAULT_PATTERN, ignore_spaces: bool = True) -> DataFrame:
    """Per level, the longest matching message in code points: ``(level, max_len)``.

    U+0020 spaces are not counted when ``ignore_spaces``; tabs always count.
    """
    picked = events.where(F.col("message").rlike(pattern))
    length = nonspace_length("message") if ignore_spaces else F.length("message").cast("long")
    return picked.groupBy("level").agg(F.max(length).cast("long").alias("max_len"))


def level_distribution(
    events: DataFrame, pattern: str = DEFAULT_PATTERN, width_ms: int = 3_600_000, dedupe: bool = True
) -> DataFrame:
    """Matching events and pattern instances per level and time-of-day bucket.

    Buckets are ``[k * width_ms, (k + 1) * width_ms)`` from midnight, valid
    times only: ``(bucket_ms, level, n, n_matches)``.
    """
    if width_ms is None or width_ms <= 0:
        raise ValueError("width_ms must be a positive number of milliseconds")
    ms = millis_of_day()
    picked = events.where(valid_time() & F.col("message").rlike(pattern)).select(
        "line_id",
        (ms - ms % F.lit(width_ms)).alias("bucket_ms"),
        "level",
        match_count("message", pattern).alias("k"),
    )
    if dedupe:
        picked = one_per_line(picked)
    return picked.groupBy("bucket_ms", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("k").cast("long").alias("n_matches")
    )


def longest_match_messages(events: DataFrame, pattern: str = DEFAULT_PATTERN, dedupe: bool = True) -> DataFrame:
    """Per level, the events holding the longest instance of ``pattern``; ties kept.

    Returns ``(line_id, level, time_text, match_len, message_len)``, message
    length without U+0020 spaces. Lines are read once: the narrow columns of
    matching events are stored, each level's greatest length comes from an
    aggregation over them, and that table, one row per level the grammar
    admits, is broadcast to pick the events. However many of them tie, none
    is gathered by level.
    """
    scored = events.where(F.col("message").rlike(pattern)).select(
        "line_id",
        "level",
        "time_text",
        longest_match_length("message", pattern).alias("match_len"),
        nonspace_length("message").alias("message_len"),
    )
    scored = stored(scored, "match-lengths")
    longest = scored.groupBy("level").agg(F.max("match_len").alias("match_len"))
    winners = scored.join(F.broadcast(longest), ["level", "match_len"], "left_semi")
    if dedupe:
        winners = one_per_line(winners)
    return winners.select("line_id", "level", "time_text", "match_len", "message_len")
