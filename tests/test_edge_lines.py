"""Exact results of every report on a handful of invented edge-case lines.

The lines are made up for the test: the first ten are events, the last six
are not (unknown level, missing ``$``, lower-case or digit logger, leading
space, stack frame).
"""

from __future__ import annotations

import pytest
from log_tables import make_tables
from logsift.operators import breakdowns as bd
from logsift.operators import reports as rep
from logsift.operators.events import events_of, filter_time_of_day

EDGE_LINES = [
    "09:00:00.000 [main] INFO  App.Boot$ - at start",
    "09:00:00.001 [main] INFO  App.Boot$ - just inside",
    "09:15:00.000 [pool 1] WARN  App.Cache$ - a b c d e f g h",
    '09:30:00.000 [] ERROR  App.Db$ - timeout, "db1"',
    "09:45:00.000 [w-1] DEBUG App.Very.Long.Name$ - ?!",
    "10:00:00.000 [w-1] ERROR App.Db$ - retry 1",
    "10:30:00.000 [w-2] ERROR App.Net$ - refused",
    "10:59:59.999 [w-2] WARN  App.Net$ - slow",
    "11:00:00.000 [main] INFO  App.Boot$ - at end",
    "01:05:00.000 [main] INFO  App.Boot$ - done.01:06:00.000 [main] ERROR App.Boot$ - glued",
    "09:20:00.000 [w-1] TRACE App.Db$ - unknown level",
    "09:21:00.000 [w-1] INFO  App.Db - no dollar",
    "09:22:00.000 [w-1] INFO  app.Db$ - lower-case logger",
    "09:23:00.000 [w-1] INFO  App.V2$ - digit in logger",
    " 09:24:00.000 [w-1] INFO  App.Db$ - leading space",
    "    at app.Db.query(Db.java:10)",
]

START, END = "09:00:00.000", "11:00:00.000"


@pytest.fixture(scope="module")
def events(spark):
    lines, files = make_tables(spark, EDGE_LINES)
    return events_of(lines, files).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_only_the_first_ten_lines_are_events(events):
    assert sorted(r.line_id for r in events.select("line_id").collect()) == list(range(1, 11))
    glued = events.where("line_id = 10").first()
    assert glued.level == "INFO" and glued.message.endswith("ERROR App.Boot$ - glued")
    assert events.where("line_id = 4").first().thread == ""


def test_level_counts(events):
    assert rows(rep.level_counts(events), "level", "n") == [("DEBUG", 1), ("ERROR", 3), ("INFO", 4), ("WARN", 2)]


def test_level_counts_in_interval_excludes_both_bounds(events):
    got = rows(rep.level_counts_in_interval(events, r"\w+", START, END), "level", "n")
    assert got == [("ERROR", 3), ("INFO", 1), ("WARN", 2)]


def test_hourly_counts_ranked(events):
    ranked = rep.rank_hours(rep.hourly_counts(events, r"\w+")).orderBy("position").collect()
    assert [(r.position, r.hour, r.n) for r in ranked] == [(1, "09", 4), (2, "10", 3), (3, "01", 1), (4, "11", 1)]


def test_max_logger_length(events):
    assert rows(rep.max_logger_length(events, r"\w+"), "level", "max_len") == [("ERROR", 7), ("INFO", 8), ("WARN", 9)]


def test_rank_error_hours(events):
    got = rep.rank_error_hours(events, r"\w+").orderBy("position").collect()
    assert [(r.hour, r.n) for r in got] == [("10", 2), ("09", 1)]


def test_max_message_length(events):
    assert rows(rep.max_message_length(events, r"\w+"), "level", "max_len") == [("ERROR", 13), ("INFO", 43), ("WARN", 8)]


def test_level_distribution(events):
    got = rows(rep.level_distribution(events, r"\w+"), "bucket_ms", "level", "n", "n_matches")
    assert got == [
        (3600000, "INFO", 1, 10),
        (32400000, "ERROR", 1, 2),
        (32400000, "INFO", 2, 4),
        (32400000, "WARN", 1, 8),
        (36000000, "ERROR", 2, 3),
        (36000000, "WARN", 1, 1),
        (39600000, "INFO", 1, 2),
    ]


def test_longest_match_messages_keeps_ties(events):
    got = rows(rep.longest_match_messages(events, r"\w+"), "level", "time_text", "match_len", "message_len")
    assert got == [
        ("ERROR", "09:30:00.000", 7, 13),
        ("ERROR", "10:30:00.000", 7, 7),
        ("INFO", "09:00:00.001", 6, 10),
        ("WARN", "10:59:59.999", 4, 4),
    ]


def test_order_report_puts_isolated_keys_last(events):
    got = rep.order_report(rep.level_counts(events)).orderBy("position").collect()
    assert [r.level for r in got] == ["DEBUG", "ERROR", "WARN", "INFO"]


def test_start_after_end_gives_nothing(events):
    assert rep.level_counts_in_interval(events, r"\w+", END, START).count() == 0
    assert rep.level_counts_in_interval(events, r"\w+", START, START).count() == 0


@pytest.mark.parametrize("bad", ["24:00:00.000", "9:00", "09:60:00.000", "", None])
def test_invalid_bounds_fail_before_reading(events, bad):
    with pytest.raises(ValueError):
        filter_time_of_day(events, bad, END)


def test_pattern_with_no_match_in_empty_message(spark):
    lines, files = make_tables(
        spark,
        [
            "12:00:00.000 [t] INFO  A.B$ - ",
            "12:00:01.000 [t] INFO  A.B$ - x",
        ],
    )
    ev = events_of(lines, files)
    assert rows(rep.level_counts(ev), "level", "n") == [("INFO", 2)]
    assert rows(rep.level_counts_in_interval(ev, r"\w+", "11:00:00.000", "13:00:00.000"), "level", "n") == [("INFO", 1)]
    # A pattern matching the empty string matches the empty message too.
    assert rows(rep.level_counts_in_interval(ev, r"x?", "11:00:00.000", "13:00:00.000"), "level", "n") == [("INFO", 2)]


def test_impossible_times_count_by_hour_but_never_inside(spark):
    lines, files = make_tables(
        spark,
        [
            "24:00:00.000 [t] INFO  A.B$ - midnight",
            "27:14:09.118 [t] WARN  A.B$ - late",
            "13:75:00.000 [t] ERROR A.B$ - minute",
            "23:59:59.999 [t] INFO  A.B$ - last",
        ],
    )
    ev = events_of(lines, files)
    assert rows(rep.level_counts(ev), "level", "n") == [("ERROR", 1), ("INFO", 2), ("WARN", 1)]
    assert rows(rep.hourly_counts(ev), "hour", "n") == [("13", 1), ("23", 1), ("24", 1), ("27", 1)]
    inside = rep.level_counts_in_interval(ev, r"\w+", "00:00:00.000", "23:59:59.999")
    assert inside.count() == 0
    assert rows(rep.level_distribution(ev, r"\w+", 3_600_000), "bucket_ms", "n") == [(82800000, 1)]


def test_code_points_and_tabs(spark):
    # Made-up messages with an emoji, accented letters and a tab.
    lines, files = make_tables(
        spark,
        [
            "12:00:00.000 [t] INFO  A.B$ - café \U0001F600",
            "12:00:01.000 [t] WARN  A.B$ - a\tb c",
        ],
    )
    ev = events_of(lines, files)
    assert rows(rep.max_message_length(ev, r"\S"), "level", "max_len") == [("INFO", 5), ("WARN", 4)]
    assert rows(rep.max_message_length(ev, r"\S", ignore_spaces=False), "level", "max_len") == [("INFO", 6), ("WARN", 5)]
    assert rows(bd.message_length_histogram(ev), "level", "bucket", "n") == [("INFO", 0, 1), ("WARN", 0, 1)]


def test_crlf_line_keeps_cr_out_of_the_message(spark):
    lines, files = make_tables(spark, ["12:00:00.000 [t] INFO  A.B$ - done\r"])
    ev = events_of(lines, files)
    assert ev.first().message == "done"


def test_logger_prefixes(spark):
    df = spark.createDataFrame([("Core.Http.Router",), ("Solo",), ("A..B",), ("A.B.",)], "logger string")
    got = {r.logger: sorted(r.p) for r in df.select("logger", bd.logger_prefixes("logger").alias("p")).collect()}
    assert got == {
        "Core.Http.Router": ["Core", "Core.Http", "Core.Http.Router"],
        "Solo": ["Solo"],
        "A..B": ["A", "A.", "A..B"],
        "A.B.": ["A", "A.B", "A.B."],
    }


def test_top_k_keeps_ties_at_the_boundary(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "logger string, n long")
    got = rows(bd.top_by_count(counts, 2, "logger"), "rank", "logger", "n")
    assert got == [(1, "a", 5), (2, "b", 4), (2, "c", 4)]
