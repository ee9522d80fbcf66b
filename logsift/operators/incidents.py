"""What failures have to do with each other: incidents across hosts, kinds of errors that come together, warnings before them.

``events`` hold one row per delivered copy, with ``log_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import millis_of_day, valid_time
from logsift.operators.failures import VARIABLE_PART, error_episodes, joined_times
from logsift.operators.line_order import last_above, log_time
from logsift.session import checkpointed, stored
from logsift.sources.collection import one_per_line


def clock_zones(zones: DataFrame) -> DataFrame:
    """The valid zone of each host's latest row: ``(host, zone)``. Only names of regions count, such as ``Europe/Berlin``."""
    regions = zones.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    latest = zones.groupBy("host").agg(F.max_by("zone", "zone_id").alias("zone"))
    return latest.where(F.col("zone").isin(*regions))


def linked_incidents(events: DataFrame, zones: DataFrame, max_gap_minutes: float = 5, min_errors: int = 3) -> DataFrame:
    """Error episodes that overlap in time and have the same main logger, joined over all hosts.

    ``(logger, start_time, end_time, hosts, n)`` in UTC. Hosts without a valid zone keep UTC. A local time
    that a clock change skips or repeats is read with the offset before the change. Episodes of
    fewer than ``min_errors`` events are left out.
    """
    local = log_time(F.col("time_text"), F.col("log_date")).alias("local")
    errors = events.where(F.col("level") == "ERROR").select("line_id", "host", "logger", local)
    errors = errors.where(F.col("local").isNotNull()).join(clock_zones(zones), "host", "left")
    moment = F.convert_timezone(F.coalesce("zone", F.lit("UTC")), F.lit("UTC"), F.col("local")).alias("log_time")
    episodes = joined_times(errors.select("line_id", "host", "logger", moment), max_gap_minutes).where(F.col("n") >= min_errors)
    return joined_intervals(checkpointed(episodes))


def joined_intervals(episodes: DataFrame) -> DataFrame:
    """Groups of episodes of one ``top_logger`` that share an instant, also through others.

    A logger's episodes are handled by the hour they start in: an hour needs only the latest end of all hours before.
    """
    rows = episodes.withColumn("chunk", F.substring(F.col("start_time").cast("string"), 1, 13))
    before = Window.partitionBy("top_logger").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("top_logger", "chunk").agg(F.max("end_time").alias("end"))
    ends = ends.select("top_logger", "chunk", F.max("end").over(before).alias("carried"))
    order = ("start_time", "end_time", "host")
    above = Window.partitionBy("top_logger", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.max("end_time").over(above), F.col("carried"))
    rows = rows.join(ends, ["top_logger", "chunk"]).withColumn("reached", reached).drop("carried")
    opens = F.col("reached").isNull() | (F.col("start_time") > F.col("reached"))
    rows = last_above(rows.withColumn("opening", F.when(opens, F.col("start_time"))), "top_logger", order, "opening", "opened")
    return rows.groupBy(F.col("top_logger").alias("logger"), F.col("opened").alias("start_time")).agg(
        F.max("end_time").alias("end_time"), F.array_sort(F.collect_set("host")).alias("hosts"), F.sum("n").alias("n")
    )


def co_occurring_errors(events: DataFrame, minutes: int = 10, min_slots: int = 2) -> DataFrame:
    """Pairs of kinds of ERROR messages that share at least ``min_slots`` slots: ``(kind_a, kind_b, n_both, n_a, n_b, lift)``.

    A slot is a host's span of ``minutes`` on one day, counted from midnight. A kind is the message with every run of
    letters and digits that holds a digit replaced by ``#``. ``lift`` is how many times more often the two
    meet than kinds spread by chance would. Kinds in too few slots to count are dropped before any are paired.
    """
    dated = (F.col("level") == "ERROR") & F.col("log_date").isNotNull() & valid_time()
    span = F.floor(millis_of_day() / (minutes * 60_000))
    kind = F.regexp_replace("message", VARIABLE_PART, "#")
    rows = events.where(dated).select(F.xxhash64("host", "log_date", span).alias("slot"), kind.alias("text"))
    rows = stored(rows.distinct().withColumn("kind", F.xxhash64("text")), "error-slots")
    slots = rows.agg(F.count_distinct("slot")).first()[0]
    kinds = rows.groupBy("kind", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_slots)
    kinds = checkpointed(kinds)
    common = rows.select("slot", "kind").join(kinds.select("kind"), "kind", "left_semi")
    pairs = common.join(common.withColumnRenamed("kind", "other"), "slot").where("kind < other")
    pairs = pairs.groupBy("kind", "other").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_slots)
    named = lambda key, to: kinds.select(F.col("kind").alias(key), F.struct("text", "n").alias(to))
    pairs = pairs.join(named("kind", "one"), "kind").join(named("other", "two"), "other")
    a, b = F.least("one", "two"), F.greatest("one", "two")
    lift = F.col("n_both") * F.lit(float(slots)) / (a["n"] * b["n"])
    return pairs.select(
        a["text"].alias("kind_a"), b["text"].alias("kind_b"), "n_both", a["n"].alias("n_a"), b["n"].alias("n_b"), lift.alias("lift")
    )


def warnings_before(warnings: DataFrame, starts: DataFrame, minutes: float) -> DataFrame:
    """Each episode's warnings up to ``minutes`` before it: ``(episode, logger, places)``, places in order of time.

    Both sides meet by host and span of time, of which a stretch before an episode touches two.
    """
    micros = int(minutes * 60_000_000)
    span = lambda moment: F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment) / micros)
    touched = F.explode(F.sequence(span(F.col("start_time")) - 1, span(F.col("start_time")))).alias("span")
    early = F.timestamp_diff("MICROSECOND", F.col("log_time"), F.col("start_time"))
    near = warnings.withColumn("span", span(F.col("log_time"))).join(starts.select("episode", "host", "start_time", touched), ["host", "span"])
    order = Window.partitionBy("episode").orderBy("log_time", "file_id", "line_no", "line_id")
    placed = near.where((early > 0) & (early <= micros)).select("episode", "logger", F.row_number().over(order).alias("place"))
    return placed.groupBy("episode", "logger").agg(F.array_sort(F.collect_list("place")).alias("places"))


def extended(found: DataFrame, before: DataFrame) -> DataFrame:
    """Every pattern of ``found`` with each logger that follows it: ``(episode, loggers, place)``.

    ``place`` is the earliest one where a pattern can end, so whatever can follow the pattern follows from there.
    """
    later = F.array_min(F.filter("places", lambda place: place > F.col("place")))
    longer = found.join(before, "episode").select("episode", F.array_append("loggers", F.col("logger")).alias("loggers"), later.alias("place"))
    return longer.where(F.col("place").isNotNull())


def error_precursors(events: DataFrame, minutes: float = 10, max_length: int = 3, min_percent: float = 1) -> DataFrame:
    """Sequences of warnings that often come before error episodes: ``(loggers, n_episodes, share, usual_share)``.

    A sequence of one to ``max_length`` loggers precedes an episode when its host's warnings of the last ``minutes`` hold
    them in this order, with others between or not. ``usual_share`` is the share of episodes preceded by it
    one hour earlier. Sequences grow by one logger at a time from the frequent ones, as none is more
    frequent than its beginning.
    """
    episodes = error_episodes(events).select(F.xxhash64("host", "start_time").alias("episode"), "host", "start_time")
    episodes = checkpointed(episodes)
    total = episodes.count()
    moment = log_time(F.col("time_text"), F.col("log_date")).alias("log_time")
    warnings = events.where(F.col("level") == "WARN").select("line_id", "file_id", "line_no", "host", "logger", moment)
    warnings = stored(one_per_line(warnings.where(F.col("log_time").isNotNull())), "warnings")
    earlier = episodes.withColumn("start_time", F.col("start_time") - F.expr("INTERVAL 1 HOUR"))
    before, usual = (checkpointed(warnings_before(warnings, starts, minutes)) for starts in (episodes, earlier))
    none = lambda: episodes.select("episode", F.array().cast("array<string>").alias("loggers"), F.lit(0).alias("place"))
    found, control, reports = none(), none(), []
    for _ in range(max_length):
        found, control = checkpointed(extended(found, before)), extended(control, usual)
        frequent = found.groupBy("loggers").agg(F.count(F.lit(1)).alias("n_episodes"))
        frequent = checkpointed(frequent.where(F.col("n_episodes") * 100 >= F.lit(float(min_percent)) * total))
        found = found.join(frequent, "loggers", "left_semi")
        control = checkpointed(control.join(frequent, "loggers", "left_semi"))
        reports.append(frequent.join(control.groupBy("loggers").agg(F.count(F.lit(1)).alias("usual")), "loggers", "left"))
    rows = reports[0]
    for more in reports[1:]:
        rows = rows.unionByName(more)
    share = lambda n: n / F.lit(float(max(total, 1)))
    return rows.select("loggers", "n_episodes", share(F.col("n_episodes")).alias("share"), share(F.coalesce("usual", F.lit(0))).alias("usual_share"))
