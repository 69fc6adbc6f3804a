"""Jobs give the same result however the event table is stored: one file, many files, or delivered text files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from activity_segments.operators.kmeans import NotEnoughProfiles
from activity_segments.plans import activity, ingest, model, segments, streams

# made-up events: (client, date, antenna, file)
ROWS = [
    (f"{i % 9:07d}A", f"{16 + i % 12}/03/2026-{i % 24:02d}:15:00.000", f"A{i % 4:02d}", f"c0/telephoneEvents-{16 + i % 12}_03_2026.csv")
    for i in range(240)
] + [("bad", "16/03/2026-09:00:00.000", "A01", "c0/telephoneEvents-16_03_2026.csv")]
COLUMNS = ["client_id", "date", "antenna_id", "file_name"]


@pytest.fixture(scope="module")
def layouts(tmp_path_factory):
    table = pa.table({name: [row[i] for row in ROWS] for i, name in enumerate(COLUMNS)})
    single, folder, text = (tmp_path_factory.mktemp(name) for name in ("single", "folder", "text"))
    pq.write_table(table, single / "phone_events.parquet")
    (folder / "phone_events.parquet").mkdir()
    for part in range(3):
        pq.write_table(table.slice(part * 81, 81), folder / "phone_events.parquet" / f"part-{part}.parquet")
    for name in {row[3] for row in ROWS}:
        path = text / "phone_events" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("ClientId;Date;AntennaId\n" + "".join(";".join(r[:3]) + "\n" for r in ROWS if r[3] == name))
    (text / "subscribers").mkdir()
    lines = "".join(f"{i:07d}A;4{i};F;ESP;Single;Low\n" for i in range(9))
    (text / "subscribers" / "clients.csv").write_text("ClientId;Age;Gender;Nationality;CivilStatus;SocioeconomicLevel\n" + lines)
    return {"single": str(single), "folder": str(folder), "text": str(text)}


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("layout", ["single", "folder"])
def test_streams_equal_their_batch_jobs(spark, layouts, layout):
    data = layouts[layout]
    accepted = ingest.ingest_events(spark, data)
    assert accepted.count() == len(ROWS) - 1
    assert _rows(streams.streaming_event_validation(spark, data)) == _rows(accepted)
    assert _rows(streams.streaming_profile_update(spark, data)) == _rows(activity.active_slots(spark, data).select("client_id", "antenna_id", "slots"))
    scored = segments.reproducible_segments(spark, data).select("client_id", "antenna_id", "prediction")
    assert _rows(streams.streaming_segment_scoring(spark, data).select("client_id", "antenna_id", "prediction")) == _rows(scored)
    assert streams.streaming_antenna_slot_counts(spark, data).agg(F.sum("events")).first()[0] == len(ROWS) - 1


def test_delivered_text_files_give_the_same_events_and_a_report(spark, layouts):
    assert _rows(ingest.ingest_events(spark, layouts["text"])) == _rows(ingest.ingest_events(spark, layouts["single"]))
    report = model.segmentation_report(spark, layouts["text"])
    assert report.count() == activity.active_slots(spark, layouts["single"]).count()


def test_assignments_cover_every_pair_and_the_second_week_is_scored(spark, layouts):
    pairs = activity.active_slots(spark, layouts["single"]).count()
    assert model.assign_segments(spark, layouts["single"]).count() == pairs
    scored = model.score_with_saved_model(spark, layouts["single"])
    late = {(r[0], r[2]) for r in ROWS[:-1] if int(r[1][:2]) >= 23}
    assert {(r["client_id"], r["antenna_id"]) for r in scored.collect()} == late


def test_a_sample_that_is_too_small_is_an_error(spark, layouts):
    with pytest.raises(NotEnoughProfiles, match="sample"):
        model.sampled_segment_fit(spark, layouts["single"], fraction=0.0)
    assert model.sampled_segment_fit(spark, layouts["single"], fraction=1.0).where("in_sample").count() > 0
