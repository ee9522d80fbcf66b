"""The collection rules: hidden files, unlisted files and re-delivered lines."""

from __future__ import annotations

import datetime as dt

from log_tables import FILES_SCHEMA, make_tables
from logsift.operators import reports as rep
from logsift.operators.events import events_of, parse_all_records, parse_logs
from logsift.sources.collection import collection_lines, hidden_path

LINE = "12:00:00.000 [t] INFO  A.B$ - hello"


def _files(spark):
    day = dt.date(2026, 3, 1)
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [
            (1, "/srv/logs/h/app.2026-03-01.0.log", "h", day, "none", "LF", at),
            (2, "/srv/logs/h/.app.2026-03-01.log.tmp", "h", day, "none", "LF", at),
            (3, "/srv/logs/h/_SUCCESS", "h", None, "none", "LF", at),
        ],
        FILES_SCHEMA,
    )


def test_hidden_path(spark):
    df = spark.createDataFrame([("/a/b/.x",), ("/a/_b/c",), ("/a/b/_c",), ("c.log",)], "p string")
    assert [r.h for r in df.select(hidden_path("p").alias("h")).collect()] == [True, False, True, False]


def test_hidden_files_drop_unlisted_files_stay_copies_count_once(spark):
    lines, _ = make_tables(
        spark,
        [
            (1, 1, LINE),
            (1, 1, LINE),  # a re-delivered copy
            (2, 2, LINE),  # line of a hidden upload leftover
            (3, 9, LINE),  # line of a file missing from log_files
            (4, 1, "not an event"),
        ],
    )
    files = _files(spark)
    coll = collection_lines(lines, files)
    got = sorted((r.line_id, r.path) for r in coll.collect())
    assert got == [(1, "/srv/logs/h/app.2026-03-01.0.log"), (3, None), (4, "/srv/logs/h/app.2026-03-01.0.log")]
    assert [(r.level, r.n) for r in rep.level_counts(events_of(lines, files)).collect()] == [("INFO", 2)]
    assert sorted(r.line_id for r in parse_logs(lines, files).collect()) == [1, 3]


def test_repeated_text_under_distinct_ids_counts_twice(spark):
    lines, files = make_tables(spark, [LINE, LINE, LINE])
    assert rep.level_counts(events_of(lines, files)).first().n == 3


def test_parse_all_records_splits_glued_records(spark):
    glued = "01:05:00.000 [main] INFO  App.Boot$ - done.01:06:00.000 [main] ERROR App.Boot$ - glued\r"
    lines, files = make_tables(spark, [glued, LINE, "junk"])
    grammar = (
        r"(\d{2}:\d{2}:\d{2}\.\d{3})\s\[([^\]]*)\]\s(WARN|INFO|DEBUG|ERROR)\s+([A-Z][A-Za-z.]+)\$\s-\s"
        r"(.*?)(?=\d{2}:\d{2}:\d{2}\.\d{3}\s\[|\r|$)"
    )
    got = sorted((r.line_id, r.record_no, r.level, r.message) for r in parse_all_records(lines, files, grammar).collect())
    assert got == [(1, 1, "INFO", "done."), (1, 2, "ERROR", "glued"), (2, 1, "INFO", "hello")]


def test_parse_all_records_with_standard_grammar_equals_parse_logs(spark):
    from logsift.functions.grammar import LOG_GRAMMAR

    lines, files = make_tables(spark, [LINE, "01:05:00.000 [m] INFO  A.B$ - x.01:06:00.000 [m] ERROR A.B$ - y"])
    a = {(r.line_id, r.message) for r in parse_all_records(lines, files, LOG_GRAMMAR).collect()}
    b = {(r.line_id, r.message) for r in parse_logs(lines, files).collect()}
    assert a == b


def test_service_name_of_dated_undated_and_compressed_files(spark):
    from logsift.sources.collection import service_name

    paths = ["/srv/logs/h/orders.2026-03-01.0.log", "/srv/logs/h/billing.log.gz", "/srv/logs/edge/gateway.2026-03-11.00000.log", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r.s for r in df.select(service_name("p").alias("s")).collect()] == ["orders", "billing", "gateway", None]
