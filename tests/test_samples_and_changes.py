"""Samples of lines, changes of volume and silent hosts, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from fractions import Fraction

import pytest

from log_tables import LINES_SCHEMA, make_tables, write_tables
from logsift.operators.failures import rate_change_points
from logsift.plans import analysis
from logsift.streaming import jobs


def test_samples_hold_the_least_draws(spark, scratch):
    made = [(k, k % 2 + 1, f"10:00:00.000 [t] {'WARN' if k % 9 else 'INFO'} App$ - text {k % 3}") for k in range(1, 80)]
    lines, files = make_tables(spark, [*made, (90, 1, "no event")])
    folder = write_tables(spark, scratch, lines.union(lines), files)
    want = []
    for group in {(f, text.split()[2]) for _, f, text in made}:
        mine = [(k, f"host-{f}", group[1], text) for k, f, text in made if (f, text.split()[2]) == group]
        want += sorted(mine, key=lambda row: hashlib.sha256(f"7:{row[0]}".encode()).digest())[:5]
    assert sorted(map(tuple, analysis.sampled_lines(spark, folder, k=5, seed=7).collect())) == sorted(want)


def plain_change(counts, min_days, factor):
    best = None
    for split in range(min_days, len(counts) - min_days + 1):
        parts = counts[:split], counts[split:]
        means = [Fraction(sum(part), len(part)) for part in parts]
        spread = sum((n - mean) ** 2 for part, mean in zip(parts, means) for n in part)
        if best is None or spread < best[0]:
            best = spread, split, *means
    return best[1:] if best and max(best[2:]) >= Fraction(str(factor)) * min(best[2:]) else None


@pytest.mark.parametrize("factor", [1.0, 1.5])
def test_changes_of_volume(spark, factor):
    draw = random.Random(8)
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=k) for k in range(12) if k != 4]
    counts = {"Even": [2] * 11, "Late": [0] * 9 + [1, 9], "Rise": [2] * 5 + [3] * 6, "Once": [0, 0, 0, 1] + [0] * 7}
    counts |= {f"Any.{chr(97 + k)}": [draw.randrange(4) for _ in days] for k in range(12)}
    rows = [(logger, day) for logger, ns in counts.items() for day, n in zip(days, ns) for _ in range(n)] + [("Even", None)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "line_id long, logger string, log_date date")
    want = {}
    for logger, ns in counts.items():
        if found := plain_change(ns, 3, factor):
            want[logger] = (days[found[0]], pytest.approx(float(found[1])), pytest.approx(float(found[2])))
    got = {r.logger: tuple(r)[1:] for r in rate_change_points(table.union(table), factor=factor).collect()}
    assert len(want) > 3 and got == want
    assert rate_change_points(table, min_days=6).collect() == rate_change_points(table.limit(0)).collect() == []


def test_silences_are_raised_corrected_and_closed(spark, tmp_path):
    source, out, at = str(tmp_path / "src"), str(tmp_path / "out"), lambda clock: dt.datetime.fromisoformat(f"2026-03-01 {clock}")
    # Arrivals made up for the test. Exactly two hours are no silence.
    batches = [
        ([("a", "01:00"), ("b", "01:00"), ("b", "03:00"), ("b", "05:00:01")], [("a", "01:00", None), ("b", "03:00", "05:00:01")]),
        ([("a", "06:00"), ("a", "01:00"), ("b", "06:30")], [("a", "01:00", "06:00"), ("b", "03:00", "05:00:01")]),
        ([("b", "04:00"), ("c", "02:00"), ("a", None)], [("a", "01:00", "06:00"), ("c", "02:00", None)]),
    ]
    for batch, want in batches:
        rows = [(k, 1, host, k, "any text", clock and at(clock)) for k, (host, clock) in enumerate(batch)]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LINES_SCHEMA).parquet(source)
        jobs.start_delivery_sessions(stream, out, f"{out}/_checkpoint").awaitTermination()
        got = sorted(map(tuple, jobs.silent_hosts(spark, out).collect()))
        assert got == [(host, at(since), resumed and at(resumed)) for host, since, resumed in want]
