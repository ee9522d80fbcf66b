"""Physical plans: reports stay in the JVM, limits and aggregations take the intended shape."""

from __future__ import annotations

from log_tables import make_tables
from logsift.operators import breakdowns as bd
from logsift.operators import quality as qa
from logsift.operators import reports as rep
from logsift.operators.events import events_of

LINES = [
    "10:00:00.000 [main] INFO  App.Core$ - started",
    "10:00:01.000 [main] ERROR App.Db$ - lost connection 7",
    "25:00:00.000 [main] WARN  App.Db$ - impossible time",
    "\tat App.Db.run(Db.java:1)",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _events(spark):
    lines, files = make_tables(spark, LINES)
    return lines, files, events_of(lines, files)


def test_reports_run_without_python(spark, capsys):
    _, _, ev = _events(spark)
    for df in (
        rep.level_counts(ev),
        rep.level_counts_in_interval(ev),
        rep.hourly_counts(ev),
        rep.max_logger_length(ev),
        rep.level_distribution(ev),
    ):
        plan = _plan(df, capsys)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_logger_length_needs_no_deduplication_shuffle(spark, capsys):
    # A maximum cannot change with copies: one exchange on the level, none on line ids.
    _, _, ev = _events(spark)
    plan = _plan(rep.max_logger_length(ev), capsys)
    assert plan.count("hashpartitioning(level") == 1
    assert "hashpartitioning(line_id" not in plan


def test_longest_messages_shuffle_events_by_line_and_only_aggregates_by_level(spark, capsys):
    _, _, ev = _events(spark)
    for df in (bd.top_longest_messages(ev), rep.longest_match_messages(ev)):
        rows = _plan(df, capsys).splitlines()
        assert any("BroadcastHashJoin" in r and "LeftSemi" in r for r in rows)
        by_level = [i for i, r in enumerate(rows) if "Exchange hashpartitioning(level" in r and "line_id" not in r]
        assert by_level
        for i in by_level:
            assert any("HashAggregate" in r for r in rows[i + 1 : i + 6])


def test_longest_messages_read_the_lines_once(spark, capsys):
    # What is left to do reads the stored lengths; a further scan of the lines would show as one of their rows.
    _, _, ev = _events(spark)
    assert "ExistingRDD" in _plan(ev, capsys)
    for df in (bd.top_longest_messages(ev), rep.longest_match_messages(ev)):
        plan = _plan(df, capsys)
        assert "FileScan parquet" in plan and "ExistingRDD" not in plan and "regexp" not in plan


def test_file_audit_uses_hash_aggregation_only(spark, capsys):
    lines, files, _ = _events(spark)
    plan = _plan(qa.file_ingest_audit(lines, files), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_file_join_moves_parsed_columns_not_raw_text(spark, capsys):
    lines, files = make_tables(spark, LINES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(bd.level_counts_by_day(events_of(lines, files, ("log_date",))), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    rows = plan.splitlines()
    exchange = next(i for i, r in enumerate(rows) if "Exchange hashpartitioning(file_id" in r and "Project" in rows[i + 1])
    assert "regexp_extract" in rows[exchange + 1]
