"""Single reports over lines of another layout, with rows written out by hand."""

from __future__ import annotations

from log_tables import make_tables, write_tables
from logsift.operators.events import Layout
from logsift.plans import reports

# Lines made up for the test: level first, a time with a one-digit hour, records that may share a line.
LINES = [
    "ERROR|7:59:00|Db|lost a b|",
    "ERROR|8:00:00|Db|lost|INFO|8:30:00|Web|served|",
    "INFO|19:00:00|Web|served all of it|",
    "no record",
]
LAYOUT = Layout(r"([A-Z]+)\|([\d:]+)\|(\w+)\|([^|]*)\|", time=2, level=1, logger=3, message=4, measured="message")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_single_reports_read_another_layout(spark, scratch):
    lines, files = make_tables(spark, LINES)
    folder = write_tables(spark, scratch, lines.union(lines), files)
    assert rows(reports.level_report(spark, folder, layout=LAYOUT)) == [("ERROR", 2), ("INFO", 1)]
    assert rows(reports.hourly_report(spark, folder, "served|a", layout=LAYOUT)) == [("19", 1), ("7", 1), ("8", 1)]
    assert rows(reports.ranked_hourly_report(spark, folder, layout=LAYOUT)) == [(1, "8", 2), (2, "19", 1), (3, "7", 1)]
    assert rows(reports.logger_length_report(spark, folder, layout=LAYOUT)) == [("ERROR", 6), ("INFO", 13)]


def test_interval_report_reads_another_layout(spark, scratch):
    lines, files = make_tables(spark, ["<10:00:00.000> WARN x", "<12:00:00.000> WARN x", "<11:00:00.000> INFO y"])
    folder = write_tables(spark, scratch, lines, files)
    layout = Layout(r"<([\d:.]+)> ([A-Z]+) (.*)", time=1, level=2, logger=3, message=3)
    found = reports.interval_level_report(spark, folder, "x|y", "09:00:00.000", "11:30:00.000", layout=layout)
    assert rows(found) == [("INFO", 1), ("WARN", 1)]
