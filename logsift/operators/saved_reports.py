"""Report files written by earlier runs: validation, typed reading and reconciliation.

``report_lines`` holds one row per stored text line of a report part file.
A line, after dropping one trailing CR, is valid when it is ``key,count``
with exactly one comma and a count of an optional minus and digits that
fits 64 bits. A run's report with any invalid line is unusable as a whole.
Types are never inferred from the text: keys stay text (``'7'`` is not
``'07'``) and counts are parsed only after the digits check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORTS = ("job1", "job2", "job2a", "job3", "job4")


def _text(line: Column) -> Column:
    """The line without one trailing CR (``\\z`` anchors at the very end)."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_report_lines(report_lines: DataFrame) -> DataFrame:
    """Adds ``text``, ``key``, ``count_text``, ``n`` and ``reason`` (null when valid)."""
    text = _text(F.col("line"))
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    count_text = F.substring_index(text, ",", -1)
    after_first = F.when(F.instr(text, ",") > 0, F.expr("substring(text, instr(text, ',') + 1)"))
    n = F.when(F.col("count_text").rlike(r"^-?\d+\z"), F.col("count_text").try_cast("long"))
    df = report_lines.withColumn("text", text)
    reason = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when((F.instr("text", ",") == 0) | (after_first == ""), F.lit("no_count"))
        .when(commas > 1, F.lit("extra_field"))
        .when(F.col("n").isNull(), F.lit("bad_count"))
    )
    return (
        df.withColumn("key", F.substring_index("text", ",", 1))
        .withColumn("count_text", count_text)
        .withColumn("n", n)
        .withColumn("reason", reason)
    )


def invalid_report_lines(report_lines: DataFrame) -> DataFrame:
    """Every malformed line with why: ``(entry_id, run_id, report, line, reason)``."""
    parsed = parse_report_lines(report_lines)
    return parsed.where(F.col("reason").isNotNull()).select("entry_id", "run_id", "report", "line", "reason")


def usable_report_lines(report_lines: DataFrame) -> DataFrame:
    """Parsed lines of the reports whose every line is valid.

    The rejected ``(run_id, report)`` pairs come from a partial aggregation
    and are removed with an anti join, so no report group is gathered in
    one task.
    """
    parsed = parse_report_lines(report_lines)
    rejected = parsed.where(F.col("reason").isNotNull()).select("run_id", "report").distinct()
    return parsed.join(rejected, ["run_id", "report"], "left_anti")


def read_saved_reports(report_lines: DataFrame) -> DataFrame:
    """Typed rows of usable reports: ``(run_id, report, part_file, line_no, key, n)``."""
    return usable_report_lines(report_lines).select("run_id", "report", "part_file", "line_no", "key", "n")


def rank_saved_hourly_reports(report_lines: DataFrame) -> DataFrame:
    """Each run's usable job2 report ranked by count: ``(run_id, position, hour, n)``.

    Ties go by hour text ascending; every row is kept. A window partition is
    one run's hourly report.
    """
    rows = usable_report_lines(report_lines.where(F.col("report") == "job2"))
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("key"))
    return rows.select("run_id", F.row_number().over(w).cast("int").alias("position"), F.col("key").alias("hour"), "n")


def merge_saved_hourly_reports(report_lines: DataFrame) -> DataFrame:
    """Hour totals over every run's usable job2 report: ``(hour, n, runs)``.

    Hours are left-padded to two characters so that ``'7'`` and ``'07'`` merge.
    """
    rows = usable_report_lines(report_lines.where(F.col("report") == "job2"))
    hour = F.when(F.length("key") < 2, F.lpad("key", 2, "0")).otherwise(F.col("key"))
    return rows.groupBy(hour.alias("hour")).agg(
        F.sum("n").cast("long").alias("n"), F.count_distinct("run_id").alias("runs")
    )


def saved_report_consistency(report_lines: DataFrame) -> DataFrame:
    """Failed checks per run: ``(run_id, check, detail)``.

    ``missing_report`` (detail: the report) for any of the five reports a run
    lacks; from usable reports only: ``job1_exceeds_job3`` (detail: level),
    ``hourly_exceeds_total``, ``ranked_differs`` (job2a's set of lines is not
    job2's) and ``negative_count`` (detail: report). Checks that compare two
    reports need both usable; a level that a usable job3 lacks counts as 0.
    """
    present = report_lines.select("run_id", "report").distinct()
    runs = report_lines.select("run_id").distinct()
    expected = runs.select("run_id", F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report"))
    missing = expected.join(present, ["run_id", "report"], "left_anti").select(
        "run_id", F.lit("missing_report").alias("check"), F.col("report").alias("detail")
    )

    usable = usable_report_lines(report_lines)
    j1 = usable.where(F.col("report") == "job1").select("run_id", "key", F.col("n").alias("n1"))
    j3 = usable.where(F.col("report") == "job3").select("run_id", "key", F.col("n").alias("n3"))
    exceeds = (
        j1.join(j3.select("run_id").distinct(), "run_id", "left_semi")
        .join(j3, ["run_id", "key"], "left")
        .where(F.col("n1") > F.coalesce(F.col("n3"), F.lit(0)))
        .select("run_id", F.lit("job1_exceeds_job3").alias("check"), F.col("key").alias("detail"))
    )

    n = F.col("n").cast("decimal(38,0)")  # two valid counts can sum to more than 64 bits hold
    sums = usable.where(F.col("report").isin("job2", "job3")).groupBy("run_id").agg(
        F.sum(F.when(F.col("report") == "job2", n)).alias("s2"),
        F.sum(F.when(F.col("report") == "job3", n)).alias("s3"),
    )
    # Both sums exist only when both reports are usable.
    hourly = sums.where(F.col("s2") > F.col("s3")).select(
        "run_id", F.lit("hourly_exceeds_total").alias("check"), F.lit(None).cast("string").alias("detail")
    )

    both = (
        usable.where(F.col("report").isin("job2", "job2a"))
        .groupBy("run_id")
        .agg(F.count_distinct("report").alias("k"))
        .where(F.col("k") == 2)
        .select("run_id")
    )
    s2 = usable.where(F.col("report") == "job2").select("run_id", "text").distinct().withColumn("a", F.lit(True))
    s2a = usable.where(F.col("report") == "job2a").select("run_id", "text").distinct().withColumn("b", F.lit(True))
    differs = (
        s2.join(s2a, ["run_id", "text"], "full")
        .where(F.col("a").isNull() | F.col("b").isNull())
        .select("run_id")
        .distinct()
        .join(both, "run_id", "left_semi")
        .select("run_id", F.lit("ranked_differs").alias("check"), F.lit(None).cast("string").alias("detail"))
    )

    negative = (
        usable.where(F.col("n") < 0)
        .select("run_id", F.lit("negative_count").alias("check"), F.col("report").alias("detail"))
        .distinct()
    )
    out = missing.unionByName(exceeds).unionByName(hourly).unionByName(differs).unionByName(negative)
    return out.distinct()
