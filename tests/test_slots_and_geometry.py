"""Hour-of-week slots, profiles and point-in-polygon on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from activity_segments.functions.dates import day_hour_label, hour_of_week
from activity_segments.operators import geo, profiles


@pytest.mark.parametrize(
    "ts, slot",
    [
        (dt.datetime(2017, 6, 5, 9, 30), 9),
        (dt.datetime(2017, 6, 5, 0, 30), 0),
        (dt.datetime(2018, 9, 9, 23, 30), 167),
        (dt.datetime(2018, 9, 4, 0, 30), 24),
        (dt.datetime(2018, 9, 9, 20, 30), 164),
    ],
)
def test_hour_of_week(spark, ts, slot):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    assert df.select(hour_of_week("ts")).first()[0] == slot


def test_day_hour_label(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 6, 5, 9, 30),)], "ts timestamp_ntz")
    assert df.select(day_hour_label("ts")).first()[0] == "#1;9"


def _events(spark, rows):
    # made-up events for the test
    return spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz")


def test_profile_of_three_events(spark):
    day = dt.date(2018, 9, 3)
    rows = [("1665053N", "A01", dt.datetime.combine(day, dt.time(h, 30))) for h in (9, 0, 23)]
    out = profiles.activity_vectors(_events(spark, rows)).collect()
    assert len(out) == 1
    features = out[0]["features"]
    assert len(features) == 168 and out[0]["active"] == 3
    assert [i for i, v in enumerate(features) if v == 1.0] == [0, 9, 23]


def test_profiles_ignore_repeats_order_and_whole_weeks(spark):
    base = [("c", "A01", dt.datetime(2026, 3, 16, 9, 5)), ("c", "A01", dt.datetime(2026, 3, 17, 18, 0))]
    shifted = [(c, a, t + dt.timedelta(weeks=1)) for c, a, t in base]
    one = profiles.active_slots(_events(spark, base)).collect()
    other = profiles.active_slots(_events(spark, list(reversed(base)) + base + shifted)).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in other] == [("c", "A01", [9, 42])]


def test_every_slot_round_trips_through_the_mask(spark):
    start = dt.datetime(2026, 3, 16)
    rows = [("c", "A01", start + dt.timedelta(hours=h)) for h in range(168)]
    out = profiles.active_slots(_events(spark, rows)).first()
    assert out["slots"] == list(range(168))


SQUARE = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
CONCAVE = [(0.0, 0.0), (4.0, 2.0), (0.0, 4.0), (2.0, 2.0), (0.0, 0.0)]


def _placed(spark, ring, points):
    cities = spark.createDataFrame(
        [("Ring", 1, [{"lng": x, "lat": y} for x, y in ring])],
        "city_name string, population int, boundary array<struct<lng: double, lat: double>>",
    )
    antennas = spark.createDataFrame(
        [(f"P{i}", 1, x, y) for i, (x, y) in enumerate(points)], "antenna_id string, intensity int, lng double, lat double"
    )
    inside = {r["antenna_id"] for r in geo.antennas_in_cities(antennas, cities).collect()}
    return [f"P{i}" in inside for i in range(len(points))]


def test_square_is_half_open(spark):
    inside = [(1, 1), (0, 1), (1, 0), (0, 0)]
    outside = [(2, 1), (1, 2), (2, 0), (0, 2), (2, 2), (-1, 1), (1, -1)]
    got = _placed(spark, SQUARE, [(float(x), float(y)) for x, y in inside + outside])
    assert got == [True] * len(inside) + [False] * len(outside)


def test_concave_ring(spark):
    assert _placed(spark, CONCAVE, [(3.0, 2.0), (1.0, 2.0)]) == [True, False]


def test_madrid_antenna_is_not_in_logrono(spark):
    madrid = [(-3.7906265259, 40.3530853269), (-3.5769081116, 40.3530853269), (-3.5769081116, 40.5349377098),
              (-3.7906265259, 40.5349377098), (-3.7906265259, 40.3530853269)]
    logrono = [(-2.5417900085, 42.4284616342), (-2.3403453827, 42.4284616342), (-2.3403453827, 42.5200036645),
               (-2.5417900085, 42.5200036645), (-2.5417900085, 42.4284616342)]
    assert _placed(spark, madrid, [(-3.710762, 40.425788)]) == [True]
    assert _placed(spark, logrono, [(-3.710762, 40.425788)]) == [False]


def test_antenna_on_an_edge_just_beyond_its_corner(spark):
    # the edge's crossing is rounded to just above the corner's longitude
    lng, lat = -2.313995, 40.12546
    ring = [(-3.956425, 40.907474), (lng, lat), (-3.0, 39.0), (-4.0, 39.5), (-3.956425, 40.907474)]
    crossings = sum(
        (y1 > lat) != (y2 > lat) and lng < (x2 - x1) * (lat - y1) / (y2 - y1) + x1 for (x1, y1), (x2, y2) in zip(ring, ring[1:])
    )
    assert _placed(spark, ring, [(lng, lat)]) == [crossings % 2 == 1]


def test_mistyped_latitude_does_not_stop_the_job(spark):
    assert _placed(spark, [(0.0, 0.0), (2.0, 0.0), (2.0, 1e10), (0.0, 1e10), (0.0, 0.0)], [(1.0, 1.0)]) == [True]


def test_open_ring_is_used_as_listed(spark):
    open_ring = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    # without the closing west edge, points inside and west of it cross only the east edge
    assert _placed(spark, open_ring, [(-1.0, 1.0), (1.0, 1.0), (3.0, 1.0)]) == [True, True, False]
