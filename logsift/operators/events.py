"""Turning lines into events, and the two event filters.

``parse_lines`` keeps the first grammar match of each line (the grammar is
anchored, so that is the match at the start) and silently drops lines without
one. ``parse_all_records`` returns every non-overlapping match, so that two
records glued onto one line become two events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.grammar import (
    DEFAULT_END,
    DEFAULT_PATTERN,
    DEFAULT_START,
    EVENT_FIELDS,
    LOG_GRAMMAR,
    check_bounds,
    inside_interval,
)
from logsift.sources.collection import one_per_line, visible_lines


def parse_lines(lines: DataFrame, grammar: str = LOG_GRAMMAR, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Events of the lines that match ``grammar``; other lines drop.

    Adds ``time_text, thread, level, logger, message`` (groups 1-5) and keeps
    the columns named in ``keep`` (default: all input columns except ``value``).
    Groups are text, unchanged: times are not range-checked here. The
    message never holds a CR, since a Java ``.`` stops at line terminators.
    Unused groups are pruned by the optimizer, so a job asking only for the
    level runs one extraction per line.
    """
    if keep is None:
        keep = tuple(c for c in lines.columns if c != "value")
    groups = [F.regexp_extract("value", grammar, i + 1).alias(name) for i, name in enumerate(EVENT_FIELDS)]
    return lines.where(F.col("value").rlike(grammar)).select(*keep, *groups)


def events_of(
    lines: DataFrame,
    files: DataFrame,
    file_columns: tuple[str, ...] = (),
    grammar: str = LOG_GRAMMAR,
) -> DataFrame:
    """Parsed events of the collection, one row per delivered copy.

    Lines are parsed before ``log_files`` is joined. When the file table is
    too large to broadcast, the join shuffles both sides on ``file_id``; it
    then moves only event lines and the parsed columns a job keeps, never
    the raw text. Call :func:`~logsift.sources.collection.one_per_line` (or
    count distinct ``line_id``) after narrowing to the needed columns.
    """
    parsed = visible_lines(parse_lines(lines, grammar), files, file_columns)
    fields = [c for c in parsed.columns if c not in EVENT_FIELDS]
    return parsed.select(*fields, *EVENT_FIELDS)


def parse_logs(lines: DataFrame, files: DataFrame, grammar: str = LOG_GRAMMAR) -> DataFrame:
    """One row per event: ``line_id`` and the five grammar fields."""
    ev = events_of(lines, files, (), grammar).select("line_id", *EVENT_FIELDS)
    return one_per_line(ev)


def parse_all_records(lines: DataFrame, files: DataFrame, grammar: str) -> DataFrame:
    """One row per non-overlapping match of ``grammar`` in a line, numbered 1.. per line.

    The five groups of every match are extracted in one pass per group and
    zipped, so the n-th element of each array belongs to the n-th match.
    Copies are removed from the parsed records, never from the raw text.
    """
    arrays = [F.regexp_extract_all("value", F.lit(grammar), i + 1).alias(name) for i, name in enumerate(EVENT_FIELDS)]
    found = visible_lines(lines, files).select("line_id", F.posexplode(F.arrays_zip(*arrays)).alias("pos", "rec"))
    return one_per_line(
        found.select(
            "line_id",
            (F.col("pos") + 1).cast("int").alias("record_no"),
            *[F.col("rec")[name].alias(name) for name in EVENT_FIELDS],
        )
    )


def filter_pattern(events: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Events whose message contains a match of ``pattern`` (case-sensitive)."""
    return events.where(F.col("message").rlike(pattern))


def filter_time_of_day(events: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Events with ``start < time_text < end``; both ends excluded, valid times only.

    The bounds are checked before any data is read.
    """
    check_bounds(start, end)
    return events.where(inside_interval(start, end))


@dataclass(frozen=True)
class Layout:
    """How a log line is read: its grammar (a Java regex), the group of each field, and the field job4 measures.

    ``measured`` is one of ``level``, ``logger`` and ``message``.
    """

    grammar: str = LOG_GRAMMAR
    time: int = 1
    level: int = 3
    logger: int = 4
    message: int = 5
    measured: str = "logger"

    def records(self, lines: DataFrame, *keep: str) -> DataFrame:
        """Every non-overlapping match in ``value``, numbered from 0 per line in ``record_no``."""
        groups = {"time_text": self.time, "level": self.level, "logger": self.logger, "message": self.message}
        fields = [F.regexp_extract_all("value", F.lit(self.grammar), i).alias(n) for n, i in groups.items()]
        found = lines.select(*keep, F.posexplode(F.arrays_zip(*fields)).alias("record_no", "_record"))
        return found.select(*keep, "record_no", *[F.col("_record")[n].alias(n) for n in groups])


# Logs whose lines may be indented, with any upper-case level and any logger name; job4 measures messages.
OPEN_LAYOUT = Layout(
    r"^\s*((\d{2}):\d{2}:\d{2}\.\d{3})\s\[([^\]]*)\]\s([A-Z]+)\s+(\S+)\s-\s(.*)", 1, 4, 5, 6, "message"
)
