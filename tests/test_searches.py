"""Searches that avoid comparing all pairs, against ones that do, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from activity_segments.operators import activity, geo

MONDAY = dt.datetime(2026, 3, 16)


def _inside(ring, lng, lat):
    crossings = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay <= lat) != (by <= lat) and lng < (bx - ax) * (lat - ay) / (by - ay) + ax:
            crossings += 1
    return crossings % 2 == 1


def test_grid_cells_lose_no_antenna(spark):
    rng = random.Random(12)
    cities = []
    for i in range(150):
        size = rng.choice([0.001, 0.05, 0.5, 3.0, 40.0, 700.0])
        x, y = rng.uniform(-8, 8), rng.uniform(-8, 8)
        ring = [(round(x + rng.uniform(-size, size), 2), round(y + rng.uniform(-size, size), 2)) for _ in range(4)]
        cities.append((f"c{i}", i, [*ring, ring[0] if i % 5 else (x, y)]))  # every fifth isn't closed
    cities += [("flat", 1, [(1.0, 1.0)] * 5), ("square", 2, [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]), cities[3]]
    corners = [p for _, _, ring in cities[:40] for p in ring[:2]]
    points = [(f"A{i}", x, y) for i, (x, y) in enumerate(corners + [(0.0, 0.0), (2.0, 2.0), (1.0, -0.0)] + [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(400)])]
    points.append(points[-1])
    expected = sorted((a, x, y, name, n) for a, x, y in points for name, n, ring in cities if _inside(ring, x, y))
    joined = geo.antennas_in_cities(
        spark.createDataFrame(points, "antenna_id string, lng double, lat double"),
        spark.createDataFrame(cities, "city_name string, population int, boundary array<struct<lng:double,lat:double>>"),
    )
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, joined.collect())) == expected and len(expected) > 1000


def test_heavy_hitters_among_many_clients(spark):
    # Clients just above and below both limits, in a crowd of rare ones.
    shares = {"1.1%": 0.011, "1%": 0.01, "0.49%": 0.0049, "0.3%": 0.003}
    total = 200_000
    names = F.when(F.lit(False), "")
    reached = 0
    for name, share in shares.items():
        names, reached = names.when(F.col("id") < reached + int(share * total), name), reached + int(share * total)
    events = spark.range(total).select(names.otherwise(F.concat(F.lit("x"), (F.col("id") % 90_000).cast("string"))).alias("client_id")).repartition(5)
    found = {r["client_id"]: r["events"] for r in activity.heavy_hitter_clients(events).collect()}
    assert set(found) == {"1.1%", "1%"}
    assert all(abs(n - shares[c] * total) <= 0.001 * total for c, n in found.items())
    assert activity.heavy_hitter_clients(events.limit(0)).count() == 0


def _slot_events(spark, sets):
    rows = [(f"{i:05d}", "A01", MONDAY + dt.timedelta(hours=int(s))) for i, slots in enumerate(sets) for s in slots]
    return spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz")
