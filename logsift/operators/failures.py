"""Following failures: episodes, new kinds of errors, changing error rates, numbers in messages.

``events`` hold one row per delivered copy, with ``log_date``. Each function
aggregates early, so later windows run over counts, not over events.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.line_order import last_above, log_time
from logsift.session import checkpointed
from logsift.sources.collection import one_per_line

# Durations in milliseconds, as "12 ms" or "dur_ms=12" (a Java regex).
DURATION = r"\d+(?=\sms(?!\w))|(?<=dur_ms=)\d+"

# A longest run of ASCII letters and digits that holds a digit (a Java regex).
VARIABLE_PART = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def logger_error_rate_change(events: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each logger's daily ERROR share beside its mean over up to seven earlier days with events.

    ``(logger, log_date, n_events, n_error, error_share, usual_share, jumped)``;
    ``jumped`` when the share exceeds ``factor`` times the usual one. Undated events are left out.
    """
    rows = one_per_line(events.where(F.col("log_date").isNotNull()).select("line_id", "logger", "log_date", "level"))
    daily = rows.groupBy("logger", "log_date").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("level") == "ERROR").alias("n_error")
    )
    daily = daily.withColumn("error_share", F.col("n_error") / F.col("n_events"))
    week = Window.partitionBy("logger").orderBy("log_date").rowsBetween(-7, -1)
    daily = daily.withColumn("usual_share", F.avg("error_share").over(week))
    # The margin keeps rounding from flagging equal shares.
    jumped = F.col("error_share") - F.lit(float(factor)) * F.col("usual_share") > F.lit(1e-9)
    return daily.withColumn("jumped", F.coalesce(jumped, F.lit(False)))


def first_seen_error_messages(events: DataFrame) -> DataFrame:
    """Kinds of ERROR messages with the date each first appeared: ``(template, first_date, n_first_day, n)``.

    A template is the message with every run of letters and digits that holds a digit replaced by ``#``.
    """
    picked = events.where((F.col("level") == "ERROR") & F.col("log_date").isNotNull())
    template = F.regexp_replace("message", VARIABLE_PART, "#").alias("template")
    daily = one_per_line(picked.select("line_id", "log_date", template)).groupBy("template", "log_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    return daily.groupBy("template").agg(
        F.min("log_date").alias("first_date"), F.min_by("n", "log_date").alias("n_first_day"), F.sum("n").alias("n")
    )


def message_number_statistics(events: DataFrame, numbers: str = DURATION) -> DataFrame:
    """Daily statistics per logger of the whole numbers that ``numbers`` matches in messages.

    ``(log_date, logger, n, min_value, max_value, mean_value, p95)``; null
    dates form one group and numbers beyond 64 bits are left out. ``p95`` is
    exact: values are counted first, and the window adds up those counts.
    """
    found = events.select(
        "line_id", "log_date", "logger", F.posexplode(F.regexp_extract_all("message", F.lit(numbers), 0)).alias("i", "text")
    )
    rows = one_per_line(found.select("line_id", "log_date", "logger", "i", F.col("text").try_cast("long").alias("value")))
    keys = ["log_date", "logger"]
    counts = rows.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("k"))
    group = Window.partitionBy(*keys)
    counts = counts.withColumn("total", F.sum("k").over(group)).withColumn(
        "up_to", F.sum("k").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    total = F.sum(F.col("value").cast("decimal(38,0)") * F.col("k")).cast("double")
    return counts.groupBy(*keys).agg(
        F.sum("k").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (total / F.sum("k")).alias("mean_value"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("total") * 95, F.col("value"))).alias("p95"),
    )


def error_episodes(events: DataFrame, max_gap_minutes: float = 5) -> DataFrame:
    """Each host's ERROR events joined into episodes: ``(host, start_time, end_time, n, top_logger)``.

    An event more than ``max_gap_minutes`` after the host's one before it
    opens a new episode. A host's times are handled in hourly chunks, so a
    host with most of the errors is spread over many tasks.
    """
    moment = log_time(F.col("time_text"), F.col("log_date")).alias("log_time")
    return joined_times(events.where(F.col("level") == "ERROR").select("line_id", "host", "logger", moment), max_gap_minutes)


def joined_times(picked: DataFrame, max_gap_minutes: float) -> DataFrame:
    """Episodes as in :func:`error_episodes` of rows with ``line_id, host, logger, log_time``; null times are left out."""
    hour = F.substring(F.col("log_time").cast("string"), 1, 13)
    times = one_per_line(picked.where(F.col("log_time").isNotNull())).groupBy("host", hour.alias("chunk"), "log_time", "logger").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = ("log_time", "logger")
    rows = last_above(times, "host", order, "log_time", "before", own=False)
    gap = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("log_time"))
    opens = F.col("before").isNull() | (gap > F.lit(int(max_gap_minutes * 60_000_000)))
    rows = rows.withColumn("opening", F.when(opens, F.col("log_time")))
    rows = last_above(rows, "host", order, "opening", "start_time")
    per_logger = rows.groupBy("host", "start_time", "logger").agg(
        F.max("log_time").alias("end_time"), F.sum("n").alias("n")
    )
    return per_logger.groupBy("host", "start_time").agg(
        F.max("end_time").alias("end_time"),
        F.sum("n").alias("n"),
        F.min(F.struct((-F.col("n")).alias("fewer"), "logger"))["logger"].alias("top_logger"),
    )


def rate_change_points(events: DataFrame, min_days: int = 3, factor: float = 1.5) -> DataFrame:
    """Loggers whose daily number of events changed for good: ``(logger, change_date, mean_before, mean_after)``.

    All dated days with events count, with 0 where a logger has none. The days are split in two parts of at
    least ``min_days`` so that the squared distances to each part's mean add up to the least; ties go to the earliest
    split. A logger is listed when one mean is at least ``factor`` times the other. All comparisons are
    between whole numbers, so nothing is rounded.
    """
    rows = one_per_line(events.where(F.col("log_date").isNotNull()).select("line_id", "logger", "log_date"))
    daily = checkpointed(rows.groupBy("logger", "log_date").agg(F.count(F.lit(1)).alias("n")))
    days = [row.log_date for row in daily.select("log_date").distinct().orderBy("log_date").collect()]  # calendar days
    whole = lambda value: (value if isinstance(value, Column) else F.lit(value)).cast("decimal(38,0)")
    counts = F.map_from_entries(F.collect_list(F.struct("log_date", "n")))
    loggers = daily.groupBy("logger").agg(counts.alias("counts"), F.sum("n").alias("total"))
    start = F.struct(
        F.lit(0).alias("day"), whole(0).alias("sum"), F.lit(0).alias("split"), whole(0).alias("before"), whole(-1).alias("gain"), whole(1).alias("size")
    )

    def step(at: Column, date: Column) -> Column:
        """Adds a day; the split behind it is kept if it takes more off the squared distances than the best so far."""
        day, total = at["day"] + 1, at["sum"] + F.coalesce(F.get(F.map_values(F.map_filter("counts", lambda d, _: d == date)), F.lit(0)), F.lit(0))
        apart = whole(total * len(days)) - whole(F.col("total") * day)
        gain, size = whole(apart * apart), whole(day * (len(days) - day))
        better = (day >= min_days) & (len(days) - day >= min_days) & (whole(gain * at["size"]) > whole(at["gain"] * size))
        take = lambda new, name: F.when(better, new).otherwise(at[name]).alias(name)
        return F.struct(
            day.alias("day"), whole(total).alias("sum"), take(day, "split"), take(whole(total), "before"), take(gain, "gain"), take(size, "size")
        )

    dates = F.array(*map(F.lit, days)).cast("array<date>")
    best = loggers.select("logger", "total", F.aggregate(dates, start, step).alias("best")).where("best.split > 0")
    split, before, after = F.col("best.split"), F.col("best.before"), F.col("total") - F.col("best.before")
    one, other = whole(before * (len(days) - split)), whole(after * split)
    changed = F.greatest(one, other) >= F.lit(Decimal(str(factor))) * F.least(one, other)
    mean = lambda total, of: total.cast("double") / of
    return best.where(changed).select(
        "logger", F.get(dates, split).alias("change_date"), mean(before, split).alias("mean_before"), mean(after, len(days) - split).alias("mean_after")
    )
