"""Incidents, errors that come together, warnings before errors and changing threads, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from log_tables import make_tables
from logsift.operators import approx, incidents
from logsift.operators.events import events_of

DAY = dt.date(2026, 3, 1)


def clock(ms):
    return f"{ms // 3_600_000:02}:{ms // 60_000 % 60:02}:{ms // 1000 % 60:02}.{ms % 1000:03}"


def events(spark, rows, days=None):
    """Events of ``(file_id, time, level, logger, message)`` rows; file n belongs to host-n. Each is delivered twice."""
    lines = [(k, f, f"{t} [t] {level} {logger}$ - {text}") for k, (f, t, level, logger, text) in enumerate(rows, 1)]
    lines, files = make_tables(spark, lines)
    if days:
        files = files.drop("log_date").join(spark.createDataFrame(days, "file_id long, log_date date"), "file_id")
    return events_of(lines.union(lines), files, ("log_date",))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incidents_join_hosts_by_utc(spark):
    burst = lambda f, t, logger="Db": [(f, f"{t}:{s:02}.000", "ERROR", logger, "x") for s in range(3)]
    # 10:00 in Berlin is 09:00 UTC; host-2 has a corrected zone, host-3 an unknown and host-4 none.
    made = burst(1, "10:00") + burst(1, "10:04") + burst(2, "18:03") + burst(3, "09:04") + burst(4, "09:30") + burst(4, "09:04", "Web")
    made += [(4, "09:04:30.000", "ERROR", "Db", "too few on its own"), (4, "24:00:00.000", "ERROR", "Db", "no time")]
    zones = [(1, "host-1", "Europe/Berlin"), (2, "host-2", "Europe/Berlin"), (5, "host-2", "Asia/Tokyo"), (6, "host-3", "Berlin"), (7, "host-9", None)]
    zones = spark.createDataFrame(zones, "zone_id long, host string, zone string")
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-01 {text}")
    assert rows(incidents.linked_incidents(events(spark, made), zones)) == [
        ("Db", at("09:00:00"), at("09:04:02"), ["host-1", "host-2", "host-3"], 12),
        ("Db", at("09:30:00"), at("09:30:02"), ["host-4"], 3),
        ("Web", at("09:04:00"), at("09:04:30"), ["host-4"], 4),
    ]


def test_clock_changes_take_the_offset_before_them(spark):
    burst = lambda t: [(1, f"{t}:00.{s:03}", "ERROR", "Db", "x") for s in range(3)]
    made = events(spark, burst("01:30") + burst("02:30"), [(1, dt.date(2026, 3, 29))])
    zones = spark.createDataFrame([(1, "host-1", "Europe/Berlin")], "zone_id long, host string, zone string")
    starts = [r.start_time.isoformat(" ") for r in incidents.linked_incidents(made, zones).collect()]
    assert sorted(starts) == ["2026-03-29 00:30:00", "2026-03-29 01:30:00"]


def test_intervals_join_through_others(spark):
    draw = random.Random(6)
    start = dt.datetime(2026, 3, 1)
    made = []
    for k in range(300):
        begin = start + dt.timedelta(minutes=draw.randrange(6000))
        made.append((f"h{k % 7}", begin, begin + dt.timedelta(minutes=draw.choice([0, 3, 20, 200])), 1, draw.choice("AB")))
    made.append(("h0", start, start + dt.timedelta(minutes=1500), 1, "B"))
    made = list({(r[0], r[1], r[4]): r for r in made}.values())
    want = []
    for logger in "AB":
        group = None
        for host, begin, end, n, _ in sorted((r for r in made if r[4] == logger), key=lambda r: r[1]):
            if group is None or begin > group[2]:
                want.append(group := [logger, begin, end, set(), 0])
            group[2], group[4] = max(group[2], end), group[4] + n
            group[3].add(host)
    episodes = spark.createDataFrame(made, "host string, start_time timestamp_ntz, end_time timestamp_ntz, n long, top_logger string")
    assert rows(incidents.joined_intervals(episodes)) == sorted(((a, b, c, sorted(h), n) for a, b, c, h, n in want), key=repr)


def test_errors_that_come_together(spark):
    draw = random.Random(2)
    kinds = ["lost db7", "lost db", "Zeta", "alpha 12ms", "é", ""]
    made = []
    for _ in range(150):
        made.append((draw.randint(1, 3), clock(draw.randrange(6 * 3_600_000)), draw.choice(["ERROR", "ERROR", "WARN"]), "App", draw.choice(kinds)))
    made += [(1, "25:00:00.000", "ERROR", "App", "Zeta"), (1, "00:00:00.000", "ERROR", "App", "once")]
    slots = defaultdict(set)
    for f, t, level, _, text in made:
        if level == "ERROR" and t < "24":
            slots[text.replace("db7", "#").replace("12ms", "#")].add((f, t[:4]))
    every = len(set().union(*slots.values()))
    want = []
    for a, b in itertools.combinations(sorted(slots), 2):
        both = len(slots[a] & slots[b])
        if both >= 2:
            want.append((a, b, both, len(slots[a]), len(slots[b]), pytest.approx(both * every / len(slots[a]) / len(slots[b]))))
    got = sorted(map(tuple, incidents.co_occurring_errors(events(spark, made)).collect()))
    assert want and got == want


def test_warnings_before_errors(spark):
    draw = random.Random(5)
    made = []
    for hour in range(1, 20):
        for host in (1, 2):
            start = hour * 3_600_000 + draw.randrange(1_800_000)
            made.append((host, clock(start), "ERROR", "App", "x"))
            for _ in range(draw.randrange(14)):
                early = draw.choice([0, 1, 1, 600_000, 600_001, draw.randrange(900_000)])
                made.append((host, clock(start - early), "WARN", draw.choice(["Aa", "Bb", "C.d"]), "y"))
    starts = [(h, t) for h, t, level, *_ in made if level == "ERROR"]
    ms = lambda t: int(t[:2]) * 3_600_000 + int(t[3:5]) * 60_000 + int(t[6:8]) * 1000 + int(t[9:])

    def preceding(shift):
        count = Counter()
        for host, start in starts:
            at = ms(start) - shift
            seen = sorted((ms(t), k, logger) for k, (h, t, level, logger, _) in enumerate(made) if h == host and level == "WARN" and at - 600_000 <= ms(t) < at)
            count.update({tuple(s[2] for s in chosen) for n in (1, 2, 3) for chosen in itertools.combinations(seen, n)})
        return count

    near, usual, total = preceding(0), preceding(3_600_000), len(starts)
    want = sorted((list(p), n, pytest.approx(n / total), pytest.approx(usual[p] / total)) for p, n in near.items() if n * 100 >= 8 * total)
    assert {len(w[0]) for w in want} == {1, 2, 3}
    assert sorted(map(tuple, incidents.error_precursors(events(spark, made), min_percent=8).collect())) == want


def test_no_errors_have_no_precursors(spark):
    assert incidents.error_precursors(events(spark, [(1, "10:00:00.000", "WARN", "A", "x")])).collect() == []


def test_threads_that_are_new_or_gone(spark):
    day = lambda n: dt.date(2026, 3, n)
    made = [("a", day(1), ""), ("a", day(14), "x"), ("a", day(15), "x"), ("a", day(28), "y"), ("a", day(20), "z"), ("b", day(2), "x"), ("c", day(29), "x"), ("d", None, "x")]
    made += [("big", day(1 + k % 28), f"t{k % 60000 if k % 28 < 14 else k % 60000 + 30000}") for k in range(120000)]
    table = spark.createDataFrame(made, "host string, log_date date, thread string")
    daily = approx.daily_threads(table).union(approx.daily_threads(table.where("host = 'a'")))
    got = {r[0]: tuple(r)[1:] for r in approx.thread_changes(daily, ("2026-03-01", "2026-03-14"), ("2026-03-15", "2026-03-28")).collect()}
    big = got.pop("big")
    assert got == {"a": (2, 3, pytest.approx(2 / 3), 0.5), "b": (1, 0, None, 1.0)}
    sides = [{t for h, d, t in made if h == "big" and lo <= d.day <= lo + 13} for lo in (1, 15)]
    exact = [len(side) for side in sides]
    assert big[0] == pytest.approx(exact[0], rel=0.05) and big[1] == pytest.approx(exact[1], rel=0.05)
    assert big[2] == pytest.approx(len(sides[1] - sides[0]) / exact[1], abs=0.05)
    assert big[3] == pytest.approx(len(sides[0] - sides[1]) / exact[0], abs=0.05)
