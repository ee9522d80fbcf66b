"""Stored report requests: validation and running many parameter sets at once.

``report_requests`` is a small control table of parameter sets (grammar,
pattern, interval, levels, bucket width, output folder). Spark checks the
requests; the valid ones are read to the driver, because their patterns
become part of the query plan. Running them does not loop over them: for
each distinct grammar the lines are parsed once, and every request applying
that grammar becomes a literal predicate on the parsed
records, tagged with its id in the same pass. A line is therefore scanned
once per distinct grammar, not once per request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.grammar import EVENT_FIELDS, LEVELS, LOG_GRAMMAR, inside_interval, valid_time


@dataclass(frozen=True)
class Request:
    """One stored parameter set."""

    request_id: int
    name: str
    line_pattern: str | None
    pattern: str | None
    start_time: str | None
    end_time: str | None
    levels: tuple[str, ...] | None
    bucket_ms: int | None
    out_dir: str | None

    @property
    def grammar(self) -> str:
        return self.line_pattern if self.line_pattern is not None else LOG_GRAMMAR


def load_requests(requests: DataFrame) -> list[Request]:
    """Read the control table, ordered by ``request_id``."""
    rows = requests.orderBy("request_id").collect()
    return [
        Request(
            r["request_id"],
            r["name"],
            r["line_pattern"],
            r["pattern"],
            r["start_time"],
            r["end_time"],
            tuple(r["levels"]) if r["levels"] is not None else None,
            r["bucket_ms"],
            r["out_dir"],
        )
        for r in rows
    ]


def compiles(regex: Column) -> Column:
    """True for a text that is a Java regex."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), regex).isNotNull()


def group_count(regex: Column) -> Column:
    """Number of capturing groups of a valid Java regex.

    Quoted text, escapes and character classes are taken out first; what is
    left opens a group with each ``(`` that no ``?`` follows and each ``(?<name>``.
    """
    for part in (r"(?s)\\Q.*?(\\E|\z)", r"(?s)\\.", r"\[\^?\]?([^\[\]]|\[[^\[\]]*\])*\]"):
        regex = F.regexp_replace(regex, part, "_")
    return F.regexp_count(regex, F.lit(r"\((?!\?)|\(\?<(?![=!])"))


def with_reason(requests: DataFrame) -> DataFrame:
    """The requests with ``reason``: the first failing check, or null when the request can run."""

    def bound(name: str) -> Column:
        return F.coalesce(F.col(name).rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"), F.lit(False))

    grammar = F.col("line_pattern")
    known_level = lambda level: F.coalesce(level.isin(*LEVELS), F.lit(False))
    same_folder = Window.partitionBy("out_dir").orderBy("request_id")
    reason = (
        F.when(F.col("pattern").isNull() | ~compiles(F.col("pattern")), "bad_pattern")
        .when(grammar.isNotNull() & (~compiles(grammar) | (group_count(grammar) < 5)), "bad_grammar")
        .when(~(bound("start_time") & bound("end_time")), "bad_time")
        .when(~F.forall("levels", known_level), "bad_levels")
        .when(~F.col("bucket_ms").between(1, 86_400_000), "bad_bucket")
        .when(F.row_number().over(same_folder) > 1, "duplicate_out_dir")
    )
    return requests.withColumn("reason", reason)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: ``(request_id, name, valid, reason)``, reason null when valid."""
    return with_reason(requests).select("request_id", "name", F.col("reason").isNull().alias("valid"), "reason")


def valid_requests(requests: DataFrame) -> list[Request]:
    """The requests that pass every check, in ``request_id`` order."""
    return load_requests(with_reason(requests).where(F.col("reason").isNull()))


def records(lines: DataFrame, grammar: str, all_matches: bool) -> DataFrame:
    """Parsed records of ``lines``: every non-overlapping match, or only the first.

    Returns ``(line_id, record_no, time_text, thread, level, logger, message)``.
    """
    if not all_matches:
        groups = [F.regexp_extract("value", grammar, i + 1).alias(n) for i, n in enumerate(EVENT_FIELDS)]
        return lines.where(F.col("value").rlike(grammar)).select("line_id", F.lit(1).alias("record_no"), *groups)
    arrays = [F.regexp_extract_all("value", F.lit(grammar), i + 1).alias(n) for i, n in enumerate(EVENT_FIELDS)]
    exploded = lines.select("line_id", F.posexplode(F.arrays_zip(*arrays)).alias("pos", "rec"))
    return exploded.select(
        "line_id", (F.col("pos") + 1).alias("record_no"), *[F.col("rec")[n].alias(n) for n in EVENT_FIELDS]
    )


def level_ok(req: Request) -> Column:
    return F.col("level").isin(*req.levels) if req.levels is not None else F.lit(True)


def tag_requests(recs: DataFrame, reqs: Sequence[Request], flags) -> DataFrame:
    """One row per (record, request) for the requests whose ``flags`` keep it.

    ``flags(req)`` returns ``(keep, {name: column})``: whether the record
    belongs to that request's input, and the per-request columns to carry.
    The request ids are literals, so this is a generate step inside the scan
    stage, not a join.
    """
    tagged = []
    names: list[str] = []
    for req in reqs:
        keep, cols = flags(req)
        names = list(cols)
        tagged.append(
            F.when(keep, F.struct(F.lit(req.request_id).cast("long").alias("request_id"), *[c.alias(k) for k, c in cols.items()]))
        )
    hits = F.filter(F.array(*tagged), lambda x: x.isNotNull())
    base = [c for c in recs.columns]
    out = recs.select(*base, F.explode(hits).alias("_req"))
    return out.select(*base, F.col("_req.request_id").alias("request_id"), *[F.col(f"_req.{n}").alias(n) for n in names])


def request_interval_counts(lines: DataFrame, reqs: Sequence[Request]) -> DataFrame:
    """Per request and level: matching first-match events inside the request's interval."""
    parts = []
    for grammar in sorted({r.grammar for r in reqs}):
        group = [r for r in reqs if r.grammar == grammar]
        recs = records(lines, grammar, all_matches=False)

        def flags(req: Request):
            keep = level_ok(req) & F.col("message").rlike(req.pattern) & inside_interval(req.start_time, req.end_time)
            return keep, {}

        tagged = tag_requests(recs, group, flags).select("line_id", "request_id", "level")
        parts.append(tagged)
    if not parts:
        return lines.sparkSession.createDataFrame([], "request_id long, level string, n long")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    deduped = union.distinct()
    return deduped.groupBy("request_id", "level").agg(F.count(F.lit(1)).alias("n"))


def request_level_distribution(lines: DataFrame, reqs: Sequence[Request]) -> DataFrame:
    """Per request with a bucket width: matching events and matches per time bucket and level."""
    from logsift.functions.grammar import match_count, millis_of_day

    reqs = [r for r in reqs if r.bucket_ms is not None]
    parts = []
    for grammar in sorted({r.grammar for r in reqs}):
        group = [r for r in reqs if r.grammar == grammar]
        recs = records(lines, grammar, all_matches=False).where(valid_time())

        def flags(req: Request):
            ms = millis_of_day()
            keep = level_ok(req) & F.col("message").rlike(req.pattern)
            return keep, {
                "bucket_ms": ms - ms % F.lit(req.bucket_ms),
                "k": match_count("message", req.pattern),
            }

        parts.append(tag_requests(recs, group, flags).select("line_id", "request_id", "bucket_ms", "level", "k"))
    if not parts:
        return lines.sparkSession.createDataFrame(
            [], "request_id long, bucket_ms long, level string, n long, n_matches long"
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    deduped = union.distinct()
    return deduped.groupBy("request_id", "bucket_ms", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("k").cast("long").alias("n_matches")
    )


def request_suite_facts(lines: DataFrame, reqs: Sequence[Request]) -> DataFrame:
    """Per-request suite facts: every match counts for the hourly reports, the first for the rest.

    Copies are removed while a record is still one row, with the answers to
    all patterns and intervals. Only then does it become one row per request,
    so the tasks that remove copies hold each record once, however many
    requests run.
    """
    from logsift.operators.suite import suite_facts

    parts = []
    for grammar in sorted({r.grammar for r in reqs}):
        group = [r for r in reqs if r.grammar == grammar]
        patterns = sorted({r.pattern for r in group})
        intervals = sorted({(r.start_time, r.end_time) for r in group})
        answers = F.array(*[F.col("message").rlike(p) for p in patterns], *[inside_interval(*i) for i in intervals])
        recs = records(lines, grammar, all_matches=True).where(reduce(or_, map(level_ok, group)))
        facts = suite_facts(
            recs.withColumn("answers", answers), group=("answers",), record_key=("line_id", "record_no")
        )

        def flags(req: Request):
            interval = len(patterns) + intervals.index((req.start_time, req.end_time))
            return level_ok(req), {
                "matches": F.col("answers")[patterns.index(req.pattern)],
                "inside": F.col("answers")[interval],
            }

        first = (F.col("record_no") == 1).alias("first")
        parts.append(
            tag_requests(facts, group, flags).select(
                "request_id", "level", "hour", "matches", "inside", first, "logger_len"
            )
        )
    return reduce(DataFrame.unionByName, parts)
