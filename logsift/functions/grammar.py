"""The log line grammar and the column expressions built on it.

A log line has the layout ``HH:mm:ss.SSS [thread] LEVEL logger$ - message``.
Every expression here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard line grammar (a Java regex). Groups: 1 time of day, 2 thread,
# 3 level, 4 logger name without its trailing "$", 5 message.
LOG_GRAMMAR = (
    r"^(\d{2}:\d{2}:\d{2}\.\d{3})\s\[([^\]]*)\]\s(WARN|INFO|DEBUG|ERROR)\s+"
    r"([A-Z][A-Za-z.]+)\$\s-\s(.*)"
)

# Names of the five grammar groups, in group order.
EVENT_FIELDS = ("time_text", "thread", "level", "logger", "message")

# Default message pattern: any message holding an ASCII letter, digit or underscore.
DEFAULT_PATTERN = r"[\w]+"

# Default time-of-day interval of the interval report; both ends are excluded.
DEFAULT_START = "19:55:33.412"
DEFAULT_END = "23:50:06.281"

# The four levels the grammar admits.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")

# A real time of day: hour 00-23, minute and second 00-59, three digits of milliseconds.
VALID_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}$"


def matches_grammar(value: Column | str, grammar: str = LOG_GRAMMAR) -> Column:
    """True when the text holds a match of ``grammar`` (Java ``find`` semantics)."""
    return F.col(value).rlike(grammar) if isinstance(value, str) else value.rlike(grammar)


def grammar_group(value: Column | str, index: int, grammar: str = LOG_GRAMMAR) -> Column:
    """Group ``index`` of the first match of ``grammar``, or '' without a match."""
    return F.regexp_extract(value, grammar, index)


def valid_time(time_text: Column | str = "time_text") -> Column:
    """True for a text that is a real ``HH:mm:ss.SSS`` time of day (24:00:00.000 is not)."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return t.rlike(VALID_TIME)


def hour_text(time_text: Column | str = "time_text") -> Column:
    """The hour as written: the first two characters, such as '07' or '27'."""
    return F.substring(time_text, 1, 2)


def hour_int(time_text: Column | str = "time_text") -> Column:
    """The hour as an integer, for times already known to be valid."""
    return F.substring(time_text, 1, 2).try_cast("int")


def minute_text(time_text: Column | str = "time_text") -> Column:
    """``HH:mm``: the first five characters."""
    return F.substring(time_text, 1, 5)


def millis_of_day(time_text: Column | str = "time_text") -> Column:
    """Milliseconds since midnight of a ``HH:mm:ss.SSS`` text (digits assumed)."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return (
        F.substring(t, 1, 2).try_cast("long") * 3_600_000
        + F.substring(t, 4, 2).try_cast("long") * 60_000
        + F.substring(t, 7, 2).try_cast("long") * 1_000
        + F.substring(t, 10, 3).try_cast("long")
    )


def time_text_of_millis(ms: Column | str) -> Column:
    """``HH:mm:ss.SSS`` text of a millisecond of the day; the inverse of :func:`millis_of_day` on valid times.

    Aggregating valid times as these fixed-width numbers and formatting the
    result keeps Spark's hash aggregation, which a minimum or maximum of
    text would turn into a sort-based one.
    """
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        (m / 3_600_000).cast("int"),
        (m % 3_600_000 / 60_000).cast("int"),
        (m % 60_000 / 1_000).cast("int"),
        (m % 1_000).cast("int"),
    )


def nonspace_length(c: Column | str) -> Column:
    """Length in code points after removing U+0020 spaces (tabs still count)."""
    return F.length(F.replace(c, F.lit(" "), F.lit(""))).cast("long")


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(c).cast("long")


def match_count(c: Column | str, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern``, scanning left to right."""
    return F.regexp_count(c, F.lit(pattern)).cast("long")


def longest_match_length(c: Column | str, pattern: str) -> Column:
    """Code-point length of the longest non-overlapping match of ``pattern``."""
    found = F.regexp_extract_all(c, F.lit(pattern), 0)
    return F.array_max(F.transform(found, lambda m: F.length(m))).cast("long")


def is_valid_bound(text: str | None) -> bool:
    """True for a ``HH:mm:ss.SSS`` text that is a real time of day."""
    import re

    return text is not None and re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}", text) is not None


def check_bounds(start: str, end: str) -> None:
    """Reject interval bounds that are not real ``HH:mm:ss.SSS`` times of day."""
    for name, value in (("start", start), ("end", end)):
        if not is_valid_bound(value):
            raise ValueError(f"{name} must be a HH:mm:ss.SSS time of day, got {value!r}")


def inside_interval(start: str, end: str, time_text: Column | str = "time_text") -> Column:
    """``start < time_text < end`` as text, for valid times only; no wrap past midnight."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return (t > F.lit(start)) & (t < F.lit(end)) & valid_time(t)
