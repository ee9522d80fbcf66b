"""Approximate summaries that stay cheap at any scale.

* Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg`` with
  2^14 registers, about 0.8% standard error). Small sets stay in the
  sketch's exact list/set mode, so a host with a hundred threads is counted
  exactly. Re-delivered copies repeat a value and cannot change a distinct
  count, so no de-duplication shuffle is needed.
* Sets that are compared later are stored as theta sketches, one per host and
  day. They can be united and subtracted without the events, and hold up to
  2^13 values exactly.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) over
  one row per line.
* Frequent messages are counted by a 64-bit hash of the text instead of the
  text itself, so the shuffle carries a few bytes per distinct message; the
  text of the (at most 1/support per level) frequent hashes is recovered in a
  second, map-side-combined pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.grammar import char_length
from logsift.sources.collection import one_per_line

HLL_LG_K = 14
THETA_LG_K = 13


def approx_distinct(events: DataFrame, key: str, value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct ``value`` texts per ``key``.

    The sketch ignores empty strings, so every text gets a one-character
    prefix: distinct texts stay distinct and the empty text is counted.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col(value)), lg_k)
    return events.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("long").alias(out))


def approx_distinct_threads_per_host(events: DataFrame) -> DataFrame:
    """``(host, threads_est)``: distinct thread texts per host, the empty thread included."""
    return approx_distinct(events, "host", "thread", "threads_est")


def approx_distinct_messages_per_level(events: DataFrame) -> DataFrame:
    """``(level, messages_est)``: distinct message texts per level."""
    return approx_distinct(events, "level", "message", "messages_est")


def daily_threads(events: DataFrame) -> DataFrame:
    """``(host, log_date, threads)``: a theta sketch of each host's thread texts per day; undated events are left out.

    Further rows of a host and day, from files that arrive later, may simply be appended to the stored ones.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), F.col("thread")), THETA_LG_K)
    return events.where(F.col("log_date").isNotNull()).groupBy("host", "log_date").agg(sketch.alias("threads"))


def thread_changes(daily: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Estimated threads per host in two ranges of days, and the shares that are new or gone.

    ``(host, n_before, n_after, new_share, gone_share)`` from the rows of :func:`daily_threads`. Both ends of a
    range count. A share is null when its range has no threads; a host needs events in one of them.
    """
    within = lambda span: F.col("log_date").between(*(F.lit(day).cast("date") for day in span))
    threads = lambda span: F.theta_union_agg(F.when(within(span), F.col("threads")), THETA_LG_K)
    sets = daily.where(within(before) | within(after)).groupBy("host").agg(threads(before).alias("a"), threads(after).alias("b"))
    size = F.theta_sketch_estimate
    share = lambda of, other: F.when(size(of) > 0, F.least(size(F.theta_difference(of, other)) / size(of), F.lit(1.0)))
    return sets.select(
        "host", size("a").alias("n_before"), size("b").alias("n_after"), share("b", "a").alias("new_share"), share("a", "b").alias("gone_share")
    )


def approx_message_length_quantiles(
    events: DataFrame, accuracy: int = 1000, dedupe: bool = True
) -> DataFrame:
    """``(level, p50, p90, p99)`` of message length in code points.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    rows = events.select("line_id", "level", char_length("message").alias("len"))
    if dedupe:
        rows = one_per_line(rows)
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("level").agg(q.alias("q")).select(
        "level",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_frequent_messages(events: DataFrame, support: float = 0.01, dedupe: bool = True) -> DataFrame:
    """``(level, message, n_est)`` for messages making up at least ``support`` of a level.

    Counts are exact per 64-bit message hash; a hash collision could only
    add to a count. At most ``1 / support`` hashes per level qualify, which
    bounds the broadcast table of frequent hashes.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be in (0, 1]")
    hashed = events.select("line_id", "level", F.xxhash64("message").alias("h"))
    if dedupe:
        hashed = one_per_line(hashed)
    counts = hashed.groupBy("level", "h").agg(F.count(F.lit(1)).alias("n_est"))
    totals = counts.groupBy("level").agg(F.sum("n_est").alias("total"))
    # One row per level: bounded by the level domain.
    frequent = counts.join(F.broadcast(totals), "level").where(F.col("n_est") >= F.col("total") * support)
    keys = frequent.select("level", "h")
    # At most 1 / support rows per level, so the broadcast is bounded. The
    # rows of one hash share their text (a collision aside), so the distinct
    # collapses them map-side in a hash aggregation and the text minimum,
    # a sort-based aggregation, sees about one row per frequent message.
    texts = (
        events.select("level", "message", F.xxhash64("message").alias("h"))
        .join(F.broadcast(keys), ["level", "h"], "left_semi")
        .distinct()
        .groupBy("level", "h")
        .agg(F.min("message").alias("message"))
    )
    return frequent.join(texts, ["level", "h"]).select("level", "message", "n_est")
