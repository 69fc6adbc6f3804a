"""Streams, incremental loads, exports and raw file reading, with restarts, on small made-up files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from activity_segments.functions.dates import file_date
from activity_segments.operators import ingest, profiles
from activity_segments.plans import incremental, model
from activity_segments.sinks import export
from activity_segments.sources.tables import EVENT_FIELDS, read_delimited_files, scan_lines
from activity_segments.streaming import jobs

# made-up event lines for the tests
LINES = {
    "c000/telephoneEvents-16_03_2026.csv": [
        "1665053N;16/03/2026-09:30:00.000;A01",
        "1665053N;16/03/2026-09:30:00.000;A01",
        "1665054P;16-03-/2026-10:05:00.000;A02",
        "bad line",
        "1665055Q;16/03/2026-11:00:00.000;A03;",
    ],
    "c001/telephoneEvents-17_03_2026.csv": [
        "1665053N;17/03/2026-18:00:00.000;A01",
        "1665056R;13/03/2026-08:00:00.000;A02",
        "1665057S;16/03/2026-23:00:00.000;A02",
    ],
}


def _write_landing(root, files):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("ClientId;Date;AntennaId\n" + "\n".join(lines) + "\n")


def test_raw_files_are_read_whole_with_their_file(spark, tmp_path):
    _write_landing(str(tmp_path), LINES)
    lines = scan_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 8 and all(not r["line"].startswith("ClientId") for r in lines)
    assert {r["file_name"] for r in lines} == set(LINES)
    raw = read_delimited_files(spark, str(tmp_path), EVENT_FIELDS)
    accepted = ingest.ingest_events(raw)
    assert accepted.count() == 6
    assert ingest.event_rejects(raw).count() == 2
    assert scan_lines(spark, str(tmp_path / "missing")).count() == 0


def _landed(spark, tmp_path, files, name):
    """Write the lines as a Parquet event table with a file_name column (one file per delivery)."""
    rows = []
    for file_name, lines in files.items():
        for line in lines:
            parts = (line.split(";", 2) + [None, None])[:3]
            rows.append((*parts, file_name))
    folder = str(tmp_path / name)
    spark.createDataFrame(rows, "client_id string, date string, antenna_id string, file_name string").write.parquet(folder)
    return folder


def test_streaming_validation_restarts_without_duplicates(spark, tmp_path):
    first = _landed(spark, tmp_path, {k: v for k, v in LINES.items() if "16_03" in k}, "land")
    out, bad, ckpt = str(tmp_path / "ok"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    jobs.run_validation(jobs.event_stream(spark, first), out, bad, ckpt)
    assert spark.read.parquet(out).count() == 3
    jobs.run_validation(jobs.event_stream(spark, first), out, bad, ckpt)
    assert spark.read.parquet(out).count() == 3
    # a later delivery lands in the same folder
    later = spark.createDataFrame(
        [("1665053N", "17/03/2026-18:00:00.000", "A01", "c001/telephoneEvents-17_03_2026.csv")],
        "client_id string, date string, antenna_id string, file_name string",
    )
    later.write.mode("append").parquet(first)
    jobs.run_validation(jobs.event_stream(spark, first), out, bad, ckpt)
    assert spark.read.parquet(out).count() == 4
    assert spark.read.parquet(bad).count() == 2


def test_streaming_profiles_equal_batch_profiles(spark, tmp_path):
    folder = _landed(spark, tmp_path, LINES, "land")
    table, ckpt = str(tmp_path / "profiles"), str(tmp_path / "ckpt")
    jobs.run_profile_updates(jobs.event_stream(spark, folder, max_files=1), table, ckpt)
    jobs.run_profile_updates(jobs.event_stream(spark, folder, max_files=1), table, ckpt)
    streamed = sorted(tuple(r) for r in jobs.read_profiles(spark, table).collect())
    batch = sorted(tuple(r) for r in profiles.active_slots(ingest.ingest_events(spark.read.parquet(folder))).collect())
    assert streamed == batch


def test_streaming_hourly_load_drops_events_later_than_a_day(spark, tmp_path):
    folder = _landed(spark, tmp_path, LINES, "land")
    sink, ckpt = str(tmp_path / "hours"), str(tmp_path / "ckpt")
    jobs.run_hourly_antenna_load(jobs.event_stream(spark, folder), sink, ckpt)
    emitted = spark.read.parquet(sink)
    closing = jobs.hourly_load(ingest.ingest_events(spark.read.parquet(folder))).join(
        emitted.select("antenna_id", "window_start"), ["antenna_id", "window_start"], "left_anti"
    )
    hours = {(r["antenna_id"], r["window_start"]): (r["events"], r["clients"]) for r in emitted.unionByName(closing).collect()}
    assert hours[("A01", dt.datetime(2026, 3, 16, 9))] == (2, 1)
    assert ("A02", dt.datetime(2026, 3, 13, 8)) not in hours
    assert hours[("A02", dt.datetime(2026, 3, 16, 23))] == (1, 1)


def test_incremental_load_survives_a_stop_before_the_ledger(spark, tmp_path, monkeypatch):
    folder = _landed(spark, tmp_path, LINES, "land")
    raw = spark.read.parquet(folder)
    target = str(tmp_path / "table")
    original = spark.createDataFrame

    def stop_at_ledger(rows, schema=None, *args, **kwargs):
        if isinstance(schema, str) and schema.startswith("file_name string, load_id"):
            raise RuntimeError("stopped before recording the load")
        return original(rows, schema, *args, **kwargs)

    monkeypatch.setattr(spark, "createDataFrame", stop_at_ledger)
    with pytest.raises(RuntimeError):
        incremental.load_new_event_files(raw, target, 1)
    monkeypatch.setattr(spark, "createDataFrame", original)
    assert incremental.read_loaded_events(spark, target).count() == 0
    loaded = []
    while batch := incremental.load_new_event_files(raw, target, 1):
        loaded.extend(batch)
    assert loaded == sorted(LINES, key=lambda n: n.split("-")[1])
    assert incremental.read_loaded_events(spark, target).count() == ingest.ingest_events(raw).count() == 6
    assert incremental.load_new_event_files(raw, target, 1) == []


def test_an_event_dated_in_the_future_stops_no_hour_from_counting(spark, tmp_path):
    # made-up deliveries of six days, the first with an event dated a month ahead
    folder, sink, ckpt = (str(tmp_path / n) for n in ("land", "hours", "ckpt"))
    for day in range(16, 22):
        lines = [("0000001A", f"{day}/03/2026-{hour:02d}:10:00.000", "A01") for hour in (3, 3, 9)]
        lines += [("0000002B", "20/04/2026-09:00:00.000", "A01"), ("0000002B", "21/03/2026-09:00:00.000", "A01")] * (day == 16)
        rows = [(*line, f"c0/telephoneEvents-{day}_03_2026.csv") for line in lines]
        spark.createDataFrame(rows, jobs.RAW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        jobs.run_hourly_antenna_load(jobs.event_stream(spark, folder), sink, ckpt)
    emitted = spark.read.parquet(sink)
    assert emitted.count() >= 4
    events = ingest.ingest_events(spark.read.parquet(folder))
    standing, others = jobs.closing_hours(events, emitted)
    found = sorted(tuple(r) for r in standing.unionByName(others).collect())
    assert found == sorted(tuple(r) for r in jobs.hourly_load(events).collect())


def test_daily_merge_is_idempotent(spark, tmp_path):
    folder = _landed(spark, tmp_path, LINES, "land")
    events = ingest.ingest_events(spark.read.parquet(folder))
    table = str(tmp_path / "daily")
    assert incremental.merge_pending_days(events, table) == [dt.date(2026, 3, 16), dt.date(2026, 3, 17)]
    before = sorted(tuple(r) for r in incremental.read_merged_profiles(spark, table).collect())
    incremental.merge_day(events, table, dt.date(2026, 3, 16))
    assert incremental.merge_pending_days(events, table) == []
    after = sorted(tuple(r) for r in incremental.read_merged_profiles(spark, table).collect())
    assert before == after
    batch = sorted(tuple(r) for r in profiles.active_slots(events).collect())
    assert [r[:3] for r in after] == batch


def test_late_files_are_merged_and_merges_compacted(spark, tmp_path):
    events = ingest.ingest_events(spark.read.parquet(_landed(spark, tmp_path, LINES, "land")))
    files = [r["file_name"] for r in events.select("file_name").distinct().orderBy("file_name").collect()]
    late = events.where(F.col("file_name") == files[0]).withColumns(
        {"file_name": F.concat(F.lit("late-"), "file_name"), "client_id": F.lit("7654321Z")}
    )
    table = str(tmp_path / "late")
    incremental.merge_pending_days(events, table)
    # A second collector's file for a date that is merged already.
    assert incremental.merge_pending_days(events.unionByName(late), table) == [min(r["d"] for r in events.select(file_date("file_name").alias("d")).collect())]
    read = lambda: sorted(tuple(r) for r in incremental.read_merged_profiles(spark, table).collect())
    before = read()
    assert [r[:3] for r in before] == sorted(tuple(r) for r in profiles.active_slots(events.unionByName(late)).collect())
    incremental.compact_profiles(spark, table)
    assert len(incremental._current_folders(spark, table)) == 1 and read() == before
    assert incremental.merge_pending_days(events.unionByName(late), table) == []
    assert read() == before


def test_report_file_is_alone_and_never_overwritten(spark, tmp_path):
    rows = spark.createDataFrame([("0000001A", "A01", 0, 30, "F", "ES", "Single", "Low")],
                                 "clientId string, antennaId string, K int, age int, gender string, nat string, civil string, socioEco string")
    when = dt.datetime(2027, 1, 9, 10, 5, 7)
    first = export.export_report(rows, str(tmp_path), now=when)
    second = export.export_report(rows, str(tmp_path), now=when)
    assert first.endswith("2027-01_09-10-05-07/analysis.csv")
    assert second.endswith("2027-01_09-10-05-07-105/analysis.csv")
    folder = first.rsplit("/", 1)[0].replace("file:", "")
    visible = [f for f in os.listdir(folder) if not f.startswith(".")]
    assert visible == ["analysis.csv"]
    with open(os.path.join(folder, "analysis.csv"), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["clientId;antennaId;K;age;gender;nat;civil;socioEco", "0000001A;A01;0;30;F;ES;Single;Low"]


def test_named_report_keeps_line_breaks_in_fields(spark, tmp_path):
    # made-up subscriber with a line break in the nationality
    row = ("0000001A", "A01", 0, 30, "F", "E\nS", "Single", "")
    rows = spark.createDataFrame([row], model.REPORT_SCHEMA)
    when = dt.datetime(2027, 1, 9, 10, 5, 7)
    first = export.export_report(rows, str(tmp_path), now=when, name="weekly")
    second = export.export_report(rows, str(tmp_path), now=when, name="weekly")
    assert first.endswith("/weekly/analysis.csv") and second.endswith("/weekly-105/analysis.csv")
    assert [tuple(r) for r in model.read_report(spark, first).collect()] == [row]


def test_report_is_written_and_read_by_several_tasks(spark, tmp_path, monkeypatch):
    joined, join = [], export._join_files
    monkeypatch.setattr(export, "_join_files", lambda spark, fs, parts, target: (joined.append(len(parts)), join(spark, fs, parts, target)))
    rows = [(f"{i:07d}A", "A01", i % 2, 30, "F", "ES", "Single", "") for i in range(200)]
    path = export.export_report(spark.createDataFrame(rows, model.REPORT_SCHEMA).repartition(4), str(tmp_path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        back = model.read_report(spark, path)
        assert back.rdd.getNumPartitions() > 1 and sorted(tuple(r) for r in back.collect()) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert joined == [5]  # the header and four parts


@pytest.mark.parametrize("text", ["a\rb", 'a"b\nc"d', "a\\\nb", "\n", 'a"b', "a;b\\"])
def test_report_fields_survive_quotes_and_line_breaks(spark, tmp_path, text):
    # made-up subscribers with odd characters in the nationality
    rows = [("0000001A", "A01", 0, 30, "F", text, "Single", ""), ("0000002A", "A01", 1, 31, "M", "ES", "", "Low")]
    path = export.export_report(spark.createDataFrame(rows, model.REPORT_SCHEMA).coalesce(1), str(tmp_path))
    whole = spark.read.options(header=True, sep=";", nullValue="\u0000", multiLine=True).schema(model.REPORT_SCHEMA).csv(path)
    assert sorted(model.read_report(spark, path).collect()) == sorted(whole.collect()) and whole.count() == 2


def test_text_lines_header_first_and_quoting(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 'say "hi"', "plain"), ("x", None, "y")], "client_id string, date string, antenna_id string")
    out = str(tmp_path / "text")
    export.export_text_lines(df, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "client_id,date,antenna_id"
    lines = {r["line"] for r in export.text_lines(df).where(~F.col("is_header")).collect()}
    assert lines == {'"a,b","say ""hi""",plain', "x,,y"}
    empty = export.text_lines(df.limit(0)).collect()
    assert [tuple(r) for r in empty] == [(True, "client_id,date,antenna_id")]


def test_partitioned_export_refuses_an_existing_folder(spark, tmp_path):
    rows = spark.createDataFrame([("0000001A", "A01", 0), ("0000002B", "A02", 1)], "clientId string, antennaId string, K int")
    out = str(tmp_path / "segments")
    export.export_partitioned(rows, out, "K")
    assert sorted(d for d in os.listdir(out) if d.startswith("segment=")) == ["segment=0", "segment=1"]
    with pytest.raises(FileExistsError):
        export.export_partitioned(rows, out, "K")
