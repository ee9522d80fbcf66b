"""Relations that hold between the reports on any input, checked on the small stored tables."""

from __future__ import annotations

import os

import pytest

from log_tables import data_root
from logsift.operators import reports as rep
from logsift.operators.events import events_of, filter_pattern
from logsift.plans import reports
from logsift.sources import tables
from logsift.sources.collection import one_per_line


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _by_key(df, key="level", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_interval_counts_never_exceed_level_counts(spark, folder):
    every = _by_key(reports.level_report(spark, folder))
    inside = _by_key(reports.interval_level_report(spark, folder))
    assert inside and all(n <= every[level] for level, n in inside.items())


def test_hourly_counts_sum_to_the_matching_events(spark, folder):
    hourly = reports.hourly_report(spark, folder)
    matching = reports.filter_pattern(spark, folder).count()
    assert sum(r.n for r in hourly.collect()) == matching


def test_ranking_is_a_permutation_of_the_hourly_report(spark, folder):
    hourly = sorted((r.hour, r.n) for r in reports.hourly_report(spark, folder).collect())
    ranked = reports.ranked_hourly_report(spark, folder).orderBy("position").collect()
    assert sorted((r.hour, r.n) for r in ranked) == hourly
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.n >= b.n for a, b in zip(ranked, ranked[1:]))


def test_input_partitioning_changes_nothing(spark, folder):
    lines, files = tables.log_lines(spark, folder), tables.log_files(spark, folder)
    results = []
    for parts in (1, 7):
        ev = events_of(lines.repartition(parts), files)
        results.append(
            (
                sorted(tuple(r) for r in rep.level_counts(ev).collect()),
                sorted(tuple(r) for r in rep.hourly_counts(ev).collect()),
                sorted(tuple(r) for r in rep.max_logger_length(ev).collect()),
                one_per_line(filter_pattern(ev).select("line_id")).count(),
            )
        )
    assert results[0] == results[1]


def test_lengths_with_spaces_are_at_least_lengths_without(spark, folder):
    ev = events_of(tables.log_lines(spark, folder), tables.log_files(spark, folder))
    without = _by_key(rep.max_message_length(ev), value="max_len")
    with_spaces = _by_key(rep.max_message_length(ev, ignore_spaces=False), value="max_len")
    assert without.keys() == with_spaces.keys()
    assert all(with_spaces[k] >= without[k] for k in without)
