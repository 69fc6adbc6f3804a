"""Row validation, date repair and lenient timestamps on small rows."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from activity_segments.operators import ingest

EVENT_SCHEMA = "client_id string, date string, antenna_id string, file_name string"


def _events(spark, rows):
    # event rows for the test
    return spark.createDataFrame([(*r, "c0/telephoneEvents-05_06_2017.csv") for r in rows], EVENT_SCHEMA)


@pytest.mark.parametrize(
    "raw_date, expected",
    [
        ("05/06/2017-09:30:00.000", dt.datetime(2017, 6, 5, 9, 30)),
        ("05-06-/2017-09:30:00.000", dt.datetime(2017, 6, 5, 9, 30)),
        ("05062017-09:30:00.000", dt.datetime(2017, 6, 5, 9, 30)),
        ("105/06/2017-09:30:00.000", dt.datetime(2017, 6, 10, 9, 30)),
        ("05/06/07/2017-09:30:00.000", dt.datetime(2017, 7, 5, 9, 30)),
        ("31/06/2017-09:30:00.000", dt.datetime(2017, 6, 30, 9, 30)),
        ("05/06/2017-24:00:00.000", dt.datetime(2017, 6, 6, 0, 0)),
        ("26/03/2017-02:30:00.000", dt.datetime(2017, 3, 26, 2, 30)),
        ("29/02/2024-23:59:59.999", dt.datetime(2024, 2, 29, 23, 59, 59, 999000)),
        ("30/02/2023-10:00:00.000", dt.datetime(2023, 2, 28, 10, 0)),
    ],
)
def test_event_dates_are_repaired_and_parsed(spark, raw_date, expected):
    out = ingest.ingest_events(_events(spark, [("1665053N", raw_date, "A01")])).collect()
    assert len(out) == 1
    assert out[0]["ts"] == expected


@pytest.mark.parametrize(
    "raw_date",
    [
        "05/13/2017-09:30:00.000",
        "5/6/2017-09:30:00.000",
        "2017-06-05-09:30:00.000",
        "05/06/2017-09:30:00",
        "00/06/2017-09:30:00.000",
        "05/06/2017-24:00:00.001",
        "05/06/2017-09:60:00.000",
        "32/06/2017-09:30:00.000",
    ],
)
def test_impossible_or_malformed_dates_are_rejected(spark, raw_date):
    raw = _events(spark, [("1665053N", raw_date, "A01")])
    assert ingest.ingest_events(raw).count() == 0
    rejects = ingest.event_rejects(raw).collect()
    assert len(rejects) == 1 and rejects[0]["reason"]
    assert rejects[0]["date"] == raw_date


@pytest.mark.parametrize(
    "client, antenna, accepted",
    [
        ("1665053N", "A01", True),
        ("1665053n", "A01", False),
        ("16650530N", "A01", False),
        (" 1665053N", "A01", True),
        ("\t1665053N", "A01", True),
        ("1665053N", "A1", False),
        ("1665053N", "A001", False),
        ("1665053N", "a01", False),
        ("1665053N", "A01;", False),
        ("1665053N", "A01 ", True),
        ("1665053N", "A01\r", True),
        ("１665053N", "A01", False),
        (None, "A01", False),
        ("1665053N", None, False),
    ],
)
def test_event_lines_match_as_a_whole(spark, client, antenna, accepted):
    raw = _events(spark, [(client, "05/06/2017-09:30:00.000", antenna)])
    assert ingest.ingest_events(raw).count() == (1 if accepted else 0)
    assert ingest.ingest_events(raw).count() + ingest.event_rejects(raw).count() == 1


def test_blank_after_separator_is_rejected(spark):
    raw = _events(spark, [("1665053N", " 05/06/2017-09:30:00.000", "A01")])
    assert ingest.ingest_events(raw).count() == 0


def test_accepted_event_fields(spark):
    out = ingest.ingest_events(_events(spark, [(" 1665053N", "05-06-/2017-09:30:00.000", "A01 ")])).collect()[0]
    assert (out["client_id"], out["date"], out["antenna_id"]) == ("1665053N", "05/06/2017-09:30:00.000", "A01")


def test_repeated_lines_stay_repeated(spark):
    rows = [("1665053N", "05/06/2017-09:30:00.000", "A01")] * 3
    assert ingest.ingest_events(_events(spark, rows)).count() == 3


def test_fail_mode_stops_on_a_rejected_row(spark):
    raw = _events(spark, [("bad", "05/06/2017-09:30:00.000", "A01")])
    with pytest.raises(Exception, match="rejected row"):
        ingest.ingest_events(raw, on_error="fail").collect()


def test_repair_without_range_checks(spark):
    raw = _events(spark, [("1665053N", "31/02/2017-09:30:00.000", "A01"), ("1665053N", "5/6/2017-09:30:00.000", "A01")])
    got = {r["date"]: r["repaired"] for r in ingest.repair_event_dates(raw).collect()}
    assert got == {"31/02/2017-09:30:00.000": "31/02/2017-09:30:00.000", "5/6/2017-09:30:00.000": None}


CLIENT_SCHEMA = "client_id string, age string, gender string, nationality string, civil_status string, socioeconomic_level string"


@pytest.mark.parametrize(
    "row, expected",
    [
        (("7893642Q", "42", "F", "UK", "Single", "Medium"), ("7893642Q", 42, "F", "UK", "Single", "Medium")),
        (("0000001B", " 30 ", "F", "ES", "Single", "Low;;"), ("0000001B", 30, "F", "ES", "Single", "Low")),
        (("0000001B", "30", "", "ES", "Single", "Low"), ("0000001B", 30, "", "ES", "Single", "Low")),
        (("0000001B", "+7", "m", "es", "SINGLE", "low"), ("0000001B", 7, "m", "es", "SINGLE", "low")),
        (("0000001B", "30", "F", "ES", "Single", ""), None),
        (("0000001B", "30", "F", "ES", "Single", None), None),
        (("0000001B", "4.5", "F", "ES", "Single", "Low"), None),
        (("0000001B", "unknown", "F", "ES", "Single", "Low"), None),
        (("0000001B", "", "F", "ES", "Single", "Low"), None),
        (("0000001B", "99999999999", "F", "ES", "Single", "Low"), None),
        (("0000001B;junk", "30", "F", "ES", "Single", "Low"), None),
    ],
)
def test_client_rows(spark, row, expected):
    # made-up subscriber rows for the test
    raw = spark.createDataFrame([row], CLIENT_SCHEMA)
    out = [tuple(r) for r in ingest.ingest_clients(raw).collect()]
    assert out == ([expected] if expected else [])
    assert len(out) + ingest.client_rejects(raw).count() == 1


def test_antenna_rows(spark):
    rows = [("A01", "100", "-3.710762", "40.425788"), ("A02", "high", "1", "2"), ("A03", " 150 ", "-3,45", "1"),
            ("A04", "5", "1e2", ".5"), ("A05", "5", "1", "")]
    raw = spark.createDataFrame(rows, "antenna_id string, intensity string, x string, y string")
    out = [tuple(r) for r in ingest.ingest_antennas(raw).collect()]
    assert sorted(out) == [("A01", 100, -3.710762, 40.425788), ("A04", 5, 100.0, 0.5)]


def test_city_rows(spark):
    madrid = ("Madrid", "3165541", "-3.7906265259,40.3530853269", "-3.5769081116,40.3530853269",
              "-3.5769081116,40.5349377098", "-3.7906265259,40.5349377098", "-3.7906265259,40.3530853269")
    four = ("Four", "10", "0,0", "1,0", "1,1", "0,1", None)
    dotted = ("Dotted", "12.345", "0,0", "1,0", "1,1", "0,1", "0,0")
    altitude = ("Alt", "7", "0,0,900", " 1 , 0 ", "1,1", "0,1", "0,0")
    raw = spark.createDataFrame([madrid, four, dotted, altitude],
                                "city_name string, population string, x1 string, x2 string, x3 string, x4 string, x5 string")
    out = {r["city_name"]: r for r in ingest.ingest_cities(raw).collect()}
    assert set(out) == {"Madrid", "Alt"}
    assert out["Madrid"]["population"] == 3165541
    assert [(p["lng"], p["lat"]) for p in out["Madrid"]["boundary"]][:2] == [(-3.7906265259, 40.3530853269), (-3.5769081116, 40.3530853269)]
    assert [(p["lng"], p["lat"]) for p in out["Alt"]["boundary"]][:2] == [(0.0, 0.0), (1.0, 0.0)]


def test_long_malformed_rows_take_little_time(spark):
    size = 1_000_000
    client, date, antenna = "0123456Q", "16/03/2026-09:30:00.000", "A07"
    rows = [
        (client, "16" + "x1" * size + "03 2026-09:30:00.000", antenna, "f"),
        (client, "12" * size, antenna, "f"),
        (client, date, " " * size + "A07 x" + " " * size, "f"),
        (client, "16" + " " * size + "2026-09:30:00.000", antenna, "f"),
        (";" * size + "x", date, antenna, "f"),
    ]
    began = time.monotonic()
    events = spark.createDataFrame(rows, "client_id string, date string, antenna_id string, file_name string")
    found = ingest.ingest_events(events).collect()
    assert [(r["client_id"], r["date"]) for r in found] == [(client, date)]
    clients = [(f"{client}{';' * size}x", *[None] * 5), (client, " " * size + "x" + " " * size + "4", *["y"] * 4)]
    subscribers = spark.createDataFrame(clients, "client_id string, age string, gender string, nationality string, civil_status string, socioeconomic_level string")
    assert ingest.ingest_clients(subscribers).count() == 0
    assert time.monotonic() - began < 20
