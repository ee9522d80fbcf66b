"""All five standard reports from one pass over the events.

Every report is a function of a handful of per-event attributes: level, hour
text, whether the message matches the pattern, whether the time lies inside
the interval, and the logger length. One aggregation over those attributes
(the *rollup*) holds at most levels x hours x 2 x 2 rows per group, whatever
the input size; the five reports are re-aggregations of that rollup. The
input is therefore scanned and shuffled once instead of once per report.

``group`` columns (``log_date``, ``request_id``) are carried through every
step, giving per-day or per-request suites from the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import hour_text, nonspace_length

REPORT_NAMES = ("job1", "job2", "job2a", "job3", "job4")


def suite_facts(
    events: DataFrame,
    matches: Column | None = None,
    inside: Column | None = None,
    group: Sequence[str] = (),
    first_record: Column | None = None,
    record_key: Sequence[str] = ("line_id",),
    hour: Column | None = None,
    measured: str = "logger",
) -> DataFrame:
    """Narrow events to the attributes the reports need, one row per record.

    ``first_record`` marks records that count for job1, job3 and job4 (the
    first match of a line) when the hourly reports count every match.
    ``hour`` is the hour's text (default: the time's first two characters)
    and ``measured`` the field whose length job4 reports. Without a
    ``record_key`` every row counts, so nothing is shuffled to remove copies.
    ``matches`` and ``inside`` are left out for records that several requests
    share; ``group`` then carries the column that tells them for each request.
    """
    first = first_record if first_record is not None else F.lit(True)
    facts = events.select(
        *record_key,
        *group,
        "level",
        (hour_text() if hour is None else hour).alias("hour"),
        *[flag.alias(name) for name, flag in (("matches", matches), ("inside", inside)) if flag is not None],
        first.alias("first"),
        nonspace_length(measured).alias("logger_len"),
    )
    return facts.distinct() if record_key else facts


def suite_rollup(facts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The small aggregate every report is derived from."""
    return facts.groupBy(*group, "level", "hour", "matches", "inside", "first").agg(
        F.count(F.lit(1)).alias("n"), F.max("logger_len").alias("max_len")
    )


def suite_reports(rollup: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The five reports as ``(*group, report, key, n, position)`` rows."""
    g = list(group)
    first = F.col("first")
    job1 = (
        rollup.where(first & F.col("matches") & F.col("inside"))
        .groupBy(*g, "level")
        .agg(F.sum("n").alias("n"))
        .select(*g, F.lit("job1").alias("report"), F.col("level").alias("key"), "n")
    )
    job2 = (
        rollup.where(F.col("matches"))
        .groupBy(*g, "hour")
        .agg(F.sum("n").alias("n"))
        .select(*g, F.lit("job2").alias("report"), F.col("hour").alias("key"), "n")
    )
    job3 = (
        rollup.where(first)
        .groupBy(*g, "level")
        .agg(F.sum("n").alias("n"))
        .select(*g, F.lit("job3").alias("report"), F.col("level").alias("key"), "n")
    )
    job4 = (
        rollup.where(first & F.col("matches"))
        .groupBy(*g, "level")
        .agg(F.max("max_len").alias("n"))
        .select(*g, F.lit("job4").alias("report"), F.col("level").alias("key"), "n")
    )
    rank = Window.partitionBy(*g).orderBy(F.desc("n"), F.asc("key")) if g else Window.orderBy(F.desc("n"), "key")
    job2a = job2.select(
        *g, F.lit("job2a").alias("report"), "key", "n", F.row_number().over(rank).cast("int").alias("position")
    )
    plain = job1.unionByName(job2).unionByName(job3).unionByName(job4).withColumn(
        "position", F.lit(None).cast("int")
    )
    return plain.unionByName(job2a).select(*g, "report", "key", F.col("n").cast("long").alias("n"), "position")


def write_suite(reports: DataFrame, out_dir: str, group: Sequence[str] = ()) -> None:
    """Write each report as a headerless ``key,n`` CSV folder ``out_dir/<report>``.

    With ``group`` columns, each report folder is partitioned by them
    (``job1/log_date=2026-03-01/...``). Rows are sorted by key, job2a rows
    by position. Reports are small aggregates, so each lands in one file per
    group.
    """
    order = F.coalesce(F.col("position"), F.lit(0))
    for name in REPORT_NAMES:
        part = reports.where(F.col("report") == name)
        writer = (
            part.repartition(1, *group) if group else part.repartition(1)
        ).sortWithinPartitions(*group, order, "key").select(*group, "key", "n").write.mode("errorifexists")
        if group:
            writer = writer.partitionBy(*group)
        writer.csv(f"{out_dir}/{name}", header=False)
