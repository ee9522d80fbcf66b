"""What stands above or around a line in its file: stack traces, a merged timeline, context of errors.

A file can hold a large share of all lines, so no step gathers one. Files are
cut into chunks of :data:`CHUNK_LINES` line numbers; a window runs inside each
chunk and one small row per chunk carries its result to the chunks below.
Lines are in order of ``line_no``, then ``line_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import DEFAULT_PATTERN, LOG_GRAMMAR, valid_time
from logsift.sources.collection import one_per_line

CHUNK_LINES = 65_536
LINE_ORDER = ("line_no", "line_id")

# A trace header or "Caused by:" line (a Java regex). Group 1 is the exception class.
EXCEPTION_LINE = r"^\s*(?:Caused\sby:\s)?([A-Za-z_$][\w$]*(?:\.[A-Za-z_$][\w$]*)+)(?::|\s*$)"


def line_chunk(chunk_lines: int = CHUNK_LINES) -> Column:
    return F.floor(F.col("line_no") / F.lit(chunk_lines))


def last_above(
    rows: DataFrame, group: str, order: Sequence[str], mark: str, name: str, own: bool = True
) -> DataFrame:
    """Add ``name``: the last non-null ``mark`` of the row's ``group`` up to the row, or before it unless ``own``.

    ``rows`` carry a ``chunk`` that grows with ``order``, which must not tie.
    """
    place = F.when(F.col(mark).isNotNull(), F.struct(*order))
    ends = rows.groupBy(group, "chunk").agg(F.max_by(mark, place).alias("_end"))
    earlier = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(group, "chunk", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    inside = Window.partitionBy(group, "chunk").orderBy(*order)
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow if own else -1)
    found = F.coalesce(F.last(mark, ignorenulls=True).over(inside), F.col("_carry"))
    return rows.join(carry, [group, "chunk"]).withColumn(name, found).drop("_carry")


def log_time(time_text: Column, log_date: Column) -> Column:
    """The moment of a valid time of day on a known date, else null."""
    text = F.concat_ws(" ", log_date.cast("string"), time_text)
    known = valid_time(time_text) & log_date.isNotNull()
    return F.when(known, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))


def attach_traces(collection: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Every line that is no event with the event above it in its file.

    ``(line_id, exception_class, event)``: the class is null for stack frames
    and other text, ``event`` a struct of line id, logger and level, or null
    when the file has no event above the line.
    """
    is_event = F.col("value").rlike(LOG_GRAMMAR)
    event = F.struct(
        "line_id",
        F.regexp_extract("value", LOG_GRAMMAR, 4).alias("logger"),
        F.regexp_extract("value", LOG_GRAMMAR, 3).alias("level"),
    )
    rows = collection.select(
        "file_id",
        "line_no",
        "line_id",
        line_chunk(chunk_lines).alias("chunk"),
        F.when(is_event, event).alias("own_event"),
        F.when(~is_event & F.col("value").rlike(EXCEPTION_LINE), F.regexp_extract("value", EXCEPTION_LINE, 1)).alias(
            "exception_class"
        ),
    )
    attached = last_above(one_per_line(rows), "file_id", LINE_ORDER, "own_event", "event")
    return attached.where(F.col("own_event").isNull()).select("line_id", "exception_class", "event")


def stack_trace_summary(collection: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Exception lines per logger and level of their event: ``(logger, level, exception_class, n, n_events)``."""
    traces = attach_traces(collection, chunk_lines).where(F.col("exception_class").isNotNull())
    keys = [F.col("event.logger").alias("logger"), F.col("event.level").alias("level"), F.col("exception_class")]
    per_event = traces.groupBy(*keys, F.col("event.line_id").alias("event_id")).agg(F.count(F.lit(1)).alias("n"))
    return per_event.groupBy("logger", "level", "exception_class").agg(
        F.sum("n").alias("n"), F.count("event_id").alias("n_events")
    )


def timed_lines(collection: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Every line with the ``log_time`` of the nearest dated event at or above it; ``collection`` has ``log_date``."""
    own = F.when(
        F.col("value").rlike(LOG_GRAMMAR), log_time(F.regexp_extract("value", LOG_GRAMMAR, 1), F.col("log_date"))
    )
    rows = collection.select(
        "file_id", "line_no", "line_id", "host", "value", line_chunk(chunk_lines).alias("chunk"), own.alias("own_time")
    )
    return last_above(one_per_line(rows), "file_id", LINE_ORDER, "own_time", "log_time")


def error_context(
    collection: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    level: str = "ERROR",
    k: int = 3,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Matching events of ``level`` with the ``k`` lines before and after each: ``(..., value, is_hit)``.

    Lines are numbered without gaps and hits looked up by number, all on
    narrow rows; only lines that are returned meet their text again.
    """
    hit = (F.regexp_extract("value", LOG_GRAMMAR, 3) == level) & F.regexp_extract("value", LOG_GRAMMAR, 5).rlike(pattern)
    rows = one_per_line(
        collection.select("file_id", "line_no", "line_id", line_chunk(chunk_lines).alias("chunk"), hit.alias("is_hit"))
    )
    earlier = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("file_id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    above = sizes.select("file_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("above"))
    inside = Window.partitionBy("file_id", "chunk").orderBy(*LINE_ORDER)
    placed = rows.join(above, ["file_id", "chunk"]).select(
        "file_id", "line_id", "is_hit", (F.col("above") + F.row_number().over(inside)).alias("place")
    )
    near = F.explode(F.sequence(F.col("place") - k, F.col("place") + k)).alias("place")
    shown = placed.join(placed.where("is_hit").select("file_id", near).distinct(), ["file_id", "place"], "left_semi")
    texts = collection.select("line_id", "file_id", "line_no", "value").join(shown.select("line_id", "is_hit"), "line_id")
    return one_per_line(texts)
