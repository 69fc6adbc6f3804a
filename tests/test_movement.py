"""Companions, stays and the antenna network against brute force on made-up events."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from activity_segments.operators import network, stays

SCHEMA = "client_id string, antenna_id string, ts timestamp_ntz"
START = dt.datetime(2026, 3, 16)


def _events(count: int, clients: int, antennas: int, hours: float, seed: int) -> list[tuple]:
    # made-up events, some exactly ten minutes apart, some repeated, many around midnight
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        minute = rng.choice([rng.randrange(int(hours * 60)), 10 * rng.randrange(int(hours * 6)), 1435 + rng.randrange(10)])
        rows.append((f"{rng.randrange(clients):07d}A", f"A{rng.randrange(antennas) * 49:02d}", START + dt.timedelta(minutes=minute)))
    return rows + rows[:20]


def expected_companions(rows):
    met = defaultdict(set)
    for (a, x, s), (b, y, t) in combinations(rows, 2):
        if a != b and x == y and abs(s - t) <= dt.timedelta(minutes=10):
            met[min(a, b), max(a, b), min(s, t).date()].add(x)
    together = defaultdict(dict)
    for (a, b, day), antennas in met.items():
        if len(antennas) > 1:
            together[a, b][day] = antennas
    return {(*p, len(d), len(set().union(*d.values())), min(d)) for p, d in together.items() if len(d) > 1}


def expected_stays(rows, pause=60):
    found = []
    for client, events in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        before, run = None, None
        for _, antenna, ts in events:
            if run and run[1] == antenna and ts - run[3] <= dt.timedelta(minutes=pause):
                run[3], run[4] = ts, run[4] + 1
            else:
                before = run and run[1]
                run = [client, antenna, ts, ts, 1, before]
                found.append(run)
    return sorted(map(tuple, found), key=str)


def test_stays_equal_a_walk_through_the_events(spark):
    rows = _events(900, 6, 2, 48, 9)
    found = stays.with_origins(stays.client_stays(spark.createDataFrame(rows, SCHEMA).repartition(3)))
    found = found.select("client_id", "antenna_id", "arrival", "departure", "events", "from_antenna").collect()
    assert sorted(map(tuple, found), key=str) == expected_stays(rows)


def test_importance_equals_the_dense_solution(spark):
    rng = random.Random(1)
    ids = [f"A{i:02d}" for i in range(12)]
    # A10 and A11 are only moved to.
    rows = [(a, b, rng.randrange(1, 90)) for a in ids[:10] for b in rng.sample(ids, 4) if a != b]
    used = sorted({x for r in rows for x in r[:2]})
    size, at = len(used), {a: i for i, a in enumerate(used)}
    matrix = np.zeros((size, size))
    for a, b, n in rows:
        matrix[at[b], at[a]] += n
    sums = matrix.sum(axis=0)
    matrix = np.where(sums > 0, matrix / np.where(sums > 0, sums, 1), 1 / size)
    exact = np.linalg.solve(np.eye(size) - 0.85 * matrix, np.full(size, 0.15 / size))
    for times in (1, 1000):
        moves = spark.createDataFrame([(a, b, n * times) for a, b, n in rows], "from_antenna string, to_antenna string, moves long")
        found = {r["antenna_id"]: r["importance"] for r in network.antenna_importance(moves).collect()}
        assert sorted(found) == used and math.isclose(sum(found.values()), 1, rel_tol=1e-9)
        assert all(math.isclose(found[a], exact[i], rel_tol=1e-5) for a, i in at.items())
    assert network.antenna_importance(moves.limit(0)).count() == 0


def test_reach_of_any_period_from_daily_summaries(spark):
    rng = random.Random(6)
    days = [0, 1, 3, 4, 8]
    rows = [(f"{int(rng.paretovariate(0.4)) % 4000:07d}A", rng.choice(["A01", "A02"]), START + dt.timedelta(days=rng.choice(days))) for _ in range(20_000)]
    rows += [("0000001A", "A03", START + dt.timedelta(days=3))] * 3
    events = spark.createDataFrame(rows, SCHEMA)
    cut = START + dt.timedelta(days=4)
    # Two summaries of parts of the events are as good as one of all.
    summaries = network.daily_reach(events.where(events.ts < cut)).unionByName(network.daily_reach(events.where(events.ts >= cut)))
    found = {tuple(r)[:3]: r["clients"] for r in network.reach_by_period(summaries).collect()}
    expected = defaultdict(set)
    for client, antenna, ts in rows:
        for first in days:
            for last in days:
                a, b = (START.date() + dt.timedelta(days=d) for d in (first, last))
                if a <= ts.date() <= b:
                    expected[antenna, a, b].add(client)
    assert set(found) == set(expected)
    assert all(abs(found[p] - len(c)) <= 0.05 * len(c) for p, c in expected.items())


def test_load_shifts_are_found_and_steady_antennas_stay_quiet(spark):
    rng = random.Random(3)
    counts = defaultdict(int)
    for antenna in ("A01", "A02", "A03", "A04"):
        for hour in range(336):
            usual = 20 if hour % 24 > 7 else 4
            if antenna == "A02" and hour >= 168 + 60:
                usual = 1  # a fault in the second week
            if antenna == "A03" and 168 + 30 <= hour < 168 + 50:
                usual *= 3  # a crowd for some hours
            counts[antenna, hour] = max(0, round(rng.gauss(usual, math.sqrt(usual) / 2)))
    for hour in range(168):
        counts["A04", hour] = 0  # not there in the first week
    rows = [("c", a, START + dt.timedelta(hours=h, minutes=m % 60)) for (a, h), n in counts.items() for m in range(n)]
    expected = set()
    week = START + dt.timedelta(days=7)
    for antenna in ("A01", "A02", "A03"):
        e, x = ([counts[antenna, h + off] for h in range(168)] for off in (0, 168))
        unit = math.sqrt(2 * sum(e) / 168)
        for name, sign in (("fall", -1), ("rise", 1)):
            total, since = 0.0, None
            for h in range(168):
                value = max(0.0, total + sign * (x[h] - e[h]) / unit - 0.5)
                since = None if value <= 0 else h if total <= 0 else since
                total = value
                if total > 12:
                    expected.add((antenna, name, week + dt.timedelta(hours=since), week + dt.timedelta(hours=h)))
                    break
    found = {tuple(r) for r in network.antenna_load_shifts(spark.createDataFrame(rows, SCHEMA), week.date()).collect()}
    assert found == expected and {f[:2] for f in found} == {("A02", "fall"), ("A03", "rise")}
