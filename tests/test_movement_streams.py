"""Stays and silence alerts from streams that stop, go on and receive late events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from activity_segments.streaming import jobs, movement
from tests.test_movement import expected_stays

FIRST = dt.date(2026, 3, 16)
DAYS = 9


def _deliveries() -> dict[int, list[tuple[str, str, dt.datetime]]]:
    # made-up events by the day of their file; some come a day late, some are repeated
    rng = random.Random(7)
    files = defaultdict(list)
    for client in range(12):
        day = 0.0
        while day < DAYS:
            ts = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(seconds=round(day * 86400, 3))
            file = min(DAYS - 1, int(day) + (rng.random() < 0.2))
            files[file] += [(f"{client:07d}B", f"A{rng.randrange(3):02d}", ts)] * rng.choice([1, 1, 2])
            day += rng.choice([0.01, 0.03, 0.2, 0.9, 2.0, 2.3]) * (1 + rng.random() / 10)
    return files


def _raw(rows, file):
    date = FIRST + dt.timedelta(days=file)
    text = lambda ts: ts.strftime("%d/%m/%Y-%H:%M:%S.") + f"{ts.microsecond // 1000:03d}"
    return [(c, text(ts), a, f"c0/telephoneEvents-{date:%d_%m_%Y}.csv") for c, a, ts in rows]


@pytest.fixture(scope="module")
def deliveries():
    return _deliveries()


def _deliver(spark, folder, files, days):
    for day in days:
        wrong = [("0000001B", "01/01/2031-00:00:00.000", "A01", f"c0/telephoneEvents-{FIRST + dt.timedelta(days=day):%d_%m_%Y}.csv")]
        rows = spark.createDataFrame(_raw(files[day], day) + wrong, jobs.RAW_EVENT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(folder)


def test_stays_are_those_of_the_batch_form(spark, deliveries, tmp_path):
    source, table, progress = (str(tmp_path / n) for n in ("in", "stays", "progress"))
    for days in (range(3), range(3, 6), range(6, DAYS)):
        _deliver(spark, source, deliveries, days)
        movement.run_stays(jobs.event_stream(spark, source, max_files=2), table, progress)
    final = movement.read_stays(spark, table, with_open=False).drop("from_antenna").collect()
    found = movement.read_stays(spark, table).select("client_id", "antenna_id", "arrival", "departure", "events", "from_antenna").collect()
    expected = expected_stays([e for rows in deliveries.values() for e in rows])
    assert sorted(map(tuple, found), key=str) == expected
    assert 0 < len(final) < len(found)
    # A batch that runs again after it was recorded changes nothing.
    again = spark.createDataFrame(_raw(deliveries[DAYS - 1], DAYS - 1), jobs.RAW_EVENT_SCHEMA)
    batches = movement._attempts(spark, table)
    movement.add_stays(movement.ingest.ingest_events(again), batches[-1][0] + 1, table)
    repeated = movement.read_stays(spark, table).count()
    movement.add_stays(movement.ingest.ingest_events(again), batches[-1][0] + 1, table)
    assert movement.read_stays(spark, table).count() == repeated


def test_each_silence_raises_one_alert(spark, deliveries, tmp_path):
    source, folder, progress = (str(tmp_path / n) for n in ("in", "silences", "progress"))
    for days in (range(4), range(4, DAYS)):
        _deliver(spark, source, deliveries, days)
        movement.run_silence_alerts(jobs.event_stream(spark, source, max_files=1), folder, progress)
    early = movement.read_silences(spark, folder).count()
    end = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=DAYS)
    movement.close_silences(jobs.event_stream(spark, source), folder, progress, end)
    expected, limit = [], dt.timedelta(hours=48)
    seen = defaultdict(set)
    for rows in deliveries.values():
        for client, _, ts in rows:
            seen[client].add(ts)
    for client, times in seen.items():
        times = sorted(times)
        for last, back in zip(times, [*times[1:], None]):
            if (back or end) - last > limit:
                expected.append((client, last, last + limit, back))
    found = [tuple(r) for r in movement.read_silences(spark, folder, end).select("client_id", "last_seen", "alert_at", "returned_at").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert 0 < early < len(expected)
    log = spark.read.schema(movement.ALERT).parquet(f"{folder}/alerts")
    assert log.groupBy("client_id", "last_seen", "returned_at").count().where("count > 1").count() == 0


def test_spans_join_across_late_events_and_keep_their_alert(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    rows = [
        ("a", at(1), at(2), False), ("a", at(5), at(6), False), ("a", at(3), at(4), False),  # the late one fills the gap
        ("b", at(1), at(9), False), ("b", at(2), at(3), False), ("b", at(11), at(11), False),  # a span inside another; exactly two days
        ("c", at(1), at(2), True), ("c", at(2), at(2), False), ("c", at(4, 1), at(5), False),
    ]
    spans = spark.createDataFrame(rows, movement.SPANS)
    found = [tuple(r) for r in movement.merged_spans(spans, F.make_dt_interval(hours=F.lit(48))).collect()]
    assert sorted(found) == [("a", at(1), at(6), False), ("b", at(1), at(11), False), ("c", at(1), at(2), True), ("c", at(4, 1), at(5), False)]
