"""Longest silence per host and day, against a brute force over the same small rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from log_tables import FILES_SCHEMA, make_tables
from logsift.operators.events import events_of
from logsift.operators.quality import host_silence_gaps


def _text(ms: int) -> str:
    return f"{ms // 3600000:02d}:{ms % 3600000 // 60000:02d}:{ms % 60000 // 1000:02d}.{ms % 1000:03d}"


def _brute(times_by_file):
    out = {}
    for file_id, times in times_by_file.items():
        ordered = sorted(set(times))
        if len(ordered) < 2:
            continue
        gap, start = max(((b - a, -a) for a, b in zip(ordered, ordered[1:])))
        out[f"host-{file_id}"] = (gap, _text(-start), _text(-start + gap))
    return out


def test_gaps_across_and_inside_buckets_with_ties_and_copies(spark):
    rng = np.random.default_rng(11)
    times_by_file = {
        1: sorted(rng.integers(0, 86_400_000, size=300).tolist()),
        2: [1_000, 61_000, 121_000, 181_000],  # equal gaps: the earliest wins
        3: [5_000],  # one time: no gap
        4: [59_999, 60_000, 3_600_000],  # the longest gap starts at a bucket edge
    }
    texts, line_id = [], 0
    for file_id, times in times_by_file.items():
        for ms in times:
            line_id += 1
            texts.append((line_id, file_id, f"{_text(ms)} [t] INFO  App.Core$ - m"))
    texts.append((1, 1, texts[0][2]))  # a re-delivered copy
    line_id += 1
    texts.append((line_id, 2, "25:00:00.000 [t] INFO  App.Core$ - impossible time"))
    lines, _ = make_tables(spark, texts)
    files = spark.createDataFrame(
        [
            (i, f"/srv/logs/host-{i}/app.2026-03-01.0.log", f"host-{i}", dt.date(2026, 3, 1), "none", "LF", dt.datetime(2026, 3, 2))
            for i in times_by_file
        ],
        FILES_SCHEMA,
    )
    want = _brute(times_by_file)
    for bucket_ms in (60_000, 7, 86_400_000):
        got = {
            r.host: (r.gap_ms, r.gap_start, r.gap_end)
            for r in host_silence_gaps(events_of(lines, files, ("log_date",)), bucket_ms).collect()
        }
        assert got == want, bucket_ms
