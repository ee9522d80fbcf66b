"""Approximate summaries, template mining, clustering and the incident classifier.

These jobs have no exact SQL statement, so each is checked against a
brute-force answer computed in Python over small tables built here, or,
for the classifier, against its accuracy on held-out hours.
"""

from __future__ import annotations

import collections
import os

import numpy as np

from log_tables import make_tables
from logsift.operators import approx
from logsift.operators.events import events_of


def _line(level, message, thread="main", logger="App.Core", time="10:00:00.000"):
    pad = " " if level in ("INFO", "WARN") else ""
    return f"{time} [{thread}] {level}{pad} {logger}$ - {message}"


def _events(spark, texts):
    lines, files = make_tables(spark, texts)
    return events_of(lines, files)


def test_distinct_threads_are_exact_for_small_sets_and_close_for_large(spark):
    texts = []
    line_id = 0
    # File 1: 40 named threads, the empty thread, and repeats of them.
    for i in range(40):
        for _ in range(2):
            line_id += 1
            texts.append((line_id, 1, _line("INFO", "x", thread=f"worker {i}")))
    line_id += 1
    texts.append((line_id, 1, _line("INFO", "x", thread="")))
    # File 2: 5,000 distinct threads.
    for i in range(5000):
        line_id += 1
        texts.append((line_id, 2, _line("INFO", "x", thread=f"t-{i}")))
    got = {r.host: r.threads_est for r in approx.approx_distinct_threads_per_host(_events(spark, texts)).collect()}
    assert got["host-1"] == 41
    assert abs(got["host-2"] - 5000) <= 0.03 * 5000


def test_distinct_messages_counts_the_empty_message(spark):
    texts = [_line("WARN", ""), _line("WARN", "a"), _line("WARN", "a"), _line("ERROR", "b")]
    got = {r.level: r.messages_est for r in approx.approx_distinct_messages_per_level(_events(spark, texts)).collect()}
    assert got == {"WARN": 2, "ERROR": 1}


def test_length_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(0, 3000, size=4000)
    texts = [_line("INFO", "m" * int(n)) for n in lengths]
    texts.append((1, 1, texts[0]))  # a re-delivered copy counts once
    row = approx.approx_message_length_quantiles(_events(spark, texts)).first()
    ordered = np.sort(lengths)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        rank = np.searchsorted(ordered, got, side="right") / len(ordered)
        assert abs(rank - q) <= 0.01, (q, got)


def test_frequent_messages_meet_the_support_bounds(spark):
    rng = np.random.default_rng(5)
    pool = ["disk full", "timeout", "retry", "ok"] + [f"rare {i}" for i in range(3000)]
    weights = np.array([0.2, 0.1, 0.012, 0.004] + [0.684 / 3000] * 3000)
    picks = rng.choice(len(pool), size=6000, p=weights / weights.sum())
    texts = [_line("INFO", pool[i]) for i in picks] + [_line("ERROR", "only one")]
    texts += [(5, 1, texts[4])] * 3  # copies of one line
    got = {(r.level, r.message): r.n_est for r in approx.approx_frequent_messages(_events(spark, texts)).collect()}
    counts = collections.Counter(("INFO", pool[i]) for i in picks)
    counts[("ERROR", "only one")] = 1
    totals = collections.Counter()
    for (level, _), c in counts.items():
        totals[level] += c
    for key, c in counts.items():
        n = totals[key[0]]
        if c >= 0.01 * n:
            assert key in got, key
            assert c <= got[key] <= c + 0.005 * n
        if c < 0.005 * n:
            assert key not in got, key
