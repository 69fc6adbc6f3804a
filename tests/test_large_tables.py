"""What keeps jobs on large event tables quick and within a task's memory, on made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector
from pyspark.sql.readwriter import DataFrameWriter

from activity_segments.operators import ingest, mllib_segments, report
from activity_segments.operators.kmeans import Centre, Centres
from activity_segments.plans import inputs, segments
from activity_segments.sinks import quarantine
from activity_segments.storage import stash
from activity_segments.streaming import jobs

RAW = "client_id string, date string, antenna_id string, file_name string"


def _raw_events(spark, clients):
    return spark.createDataFrame([(f"{i:07d}Q", "16/03/2026-09:30:00.000", "A07", "c/telephoneEvents-16_03_2026.csv") for i in range(clients)], RAW)


def test_validation_evaluates_each_part_of_a_line_once(spark, tmp_path):
    _raw_events(spark, 5).write.parquet(f"{tmp_path}/events")
    text = StringIO()
    with redirect_stdout(text):
        ingest.ingest_events(spark.read.parquet(f"{tmp_path}/events")).explain("codegen")
    # Repeated parts would make the compiled method about twice as long.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue()))) < 5000


def test_outcomes_are_written_side_by_side_without_a_sort(spark, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(quarantine.OPEN_FILES))), write(self, *a, **k))[1])
    before = spark.conf.get(quarantine.OPEN_FILES)
    raw = _raw_events(spark, 20).unionByName(spark.createDataFrame([("x", None, "A1", "f")] * 3, RAW))
    quarantine.write_validated(ingest.classify_events(raw), f"{tmp_path}/out", ("client_id",), {"client_id": "raw_client_id"})
    assert seen == [2] and spark.conf.get(quarantine.OPEN_FILES) == before
    assert quarantine.read_accepted(spark, f"{tmp_path}/out", ("client_id",), "client_id string").count() == 20
    assert quarantine.read_rejected(spark, f"{tmp_path}/out", ("client_id",), "client_id string, reason string").count() == 3


def test_kmeans_keeps_short_vectors_of_few_profiles_a_file(spark, monkeypatch):
    fitted, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, data: (fitted.append(data), fit(self, data))[1])
    rows = [(f"{i:07d}Q", "A07", dt.datetime(2026, 3, 16, i % 24)) for i in range(60)]
    mllib_segments.fit_segments(spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz"))
    vectors = [r["features"] for r in fitted[0].collect()]
    assert len(vectors) == 60 and all(isinstance(v, SparseVector) and v.numNonzeros() == 1 for v in vectors)
    assert len(stash(spark.range(100).coalesce(1), "numbers", 10).inputFiles()) == 10


def test_kmeans_spreads_profiles_over_tasks_by_their_number(spark, monkeypatch):
    fitted, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, data: (fitted.append(data), fit(self, data))[1])
    monkeypatch.setattr(mllib_segments, "FILE_PROFILES", 5)
    rows = [(f"{i:07d}Q", "A07", dt.datetime(2026, 3, 16, i % 24)) for i in range(60)]
    found = mllib_segments.fit_segments(spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz"))
    assert fitted[0].rdd.getNumPartitions() == 12 and fitted[0].count() == 60
    assert sum(found.members()) == 60


def test_patterns_are_stored_without_their_vectors(spark, monkeypatch):
    stored, keep = {}, mllib_segments.stash
    monkeypatch.setattr(mllib_segments, "stash", lambda df, name, *a: (stored.update({name: df.columns}), keep(df, name, *a))[1])
    rows = [(f"{i:07d}Q", "A07", dt.datetime(2026, 3, 16, i % 24)) for i in range(60)]
    fit = mllib_segments.fit_segments(spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz"))
    assert stored["patterns"] == ["w0", "w1", "w2", "weight"]
    assert {(tuple(r["slots"]), r["active"], r["weight"], r["features"].numNonzeros()) for r in fit.patterns.collect()} == {
        ((h,), 1, 3 if h < 12 else 2, 1) for h in range(24)
    }


def test_daily_counts_score_each_set_of_hours_once(spark, monkeypatch):
    scored, assign = [], report.assign
    monkeypatch.setattr(report, "assign", lambda df, *a: (scored.append(df), assign(df, *a))[1])
    rows = [(f"{i:07d}Q", "A07", dt.datetime(2026, 3, 16, i % 3)) for i in range(60)]
    events = spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz")
    centres = Centres(tuple(Centre(1, tuple(int(j == hour) for j in range(168))) for hour in (0, 1)))
    found = {r["prediction"]: r["profiles"] for r in report.daily_segment_counts(events, centres).collect()}
    assert found == {0: 40, 1: 20} and scored[0].count() == 3


def test_weekly_segments_validate_the_events_once(spark, tmp_path, monkeypatch):
    asked, accepted = [], inputs.accepted_events
    monkeypatch.setattr(inputs, "accepted_events", lambda *a: (asked.append(a), accepted(*a))[1])
    rows = [(f"{i:07d}Q", f"{d}/03/2026-0{i % 2}:30:00.000", "A07", f"c/telephoneEvents-{d}_03_2026.csv") for i in range(6) for d in (16, 23)]
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/phone_events.parquet")
    moves = {(r["from_segment"], r["to_segment"]): r["pairs"] for r in segments.segment_transition_matrix(spark, str(tmp_path)).collect()}
    assert moves == {(0, 0): 3, (0, 1): 0, (1, 0): 0, (1, 1): 3} and len(asked) == 1


def test_hourly_load_holds_few_entries_for_many_clients(spark, tmp_path):
    _raw_events(spark, 500).write.parquet(f"{tmp_path}/events")
    query = jobs.run_hourly_antenna_load(jobs.event_stream(spark, f"{tmp_path}/events"), f"{tmp_path}/hours", f"{tmp_path}/checkpoint")
    held = max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"])
    assert 0 < held <= jobs.CLIENT_GROUPS
