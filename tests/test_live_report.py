"""The live report takes delivered text files, counts each once and goes on after a stop."""

from __future__ import annotations

from activity_segments.operators.kmeans import Centre, Centres
from activity_segments.plans import streams
from activity_segments.plans.segments import save_centres

NIGHT, DAY = (tuple(int(slot % 24 // 12 == half) for slot in range(168)) for half in (0, 1))


def test_new_files_enter_once_and_rejects_keep_a_reason(spark, tmp_path):
    events, clients, state = (tmp_path / name for name in ("event", "client", "state"))
    (events / "north").mkdir(parents=True)
    clients.mkdir()
    # Made-up subscribers and events.
    (clients / "clients.csv").write_text(
        "ClientId;Age;Gender;Nationality;CivilStatus;SocioeconomicLevel\n0000001A;31;F;;Single;Low\n0000002B;x;M;ESP;Single;Low\n"
    )
    save_centres(spark, Centres((Centre(1, NIGHT, 0), Centre(1, DAY, 0))), str(tmp_path / "centres"))
    update = lambda: sorted(map(tuple, streams.live_report(spark, str(events), str(clients), str(tmp_path / "centres"), str(state)).collect()))

    (events / "north" / "telephoneEvents-16_03_2026.csv").write_text(
        "ClientId;Date;AntennaId\n0000001A;16/03/2026-01:00:00.000;A01\n0000002B;16/03/2026-01:00:00.000;A01\nbroken\n"
    )
    person = (31, "F", "", "Single", "Low")
    assert update() == [("0000001A", "A01", 0, *person)]
    (events / "north" / "telephoneEvents-17_03_2026.csv").write_text(
        "ClientId;Date;AntennaId\n" + "".join(f"0000001A;17/03/2026-{hour}:00:00.000;A01\n" for hour in (13, 14, 15))
        + "0000001A;17/03/2026-02:00:00.000;A02\n"
    )
    expected = [("0000001A", "A01", 1, *person), ("0000001A", "A02", 0, *person)]
    assert update() == expected
    assert update() == expected  # nothing new
    rejects = spark.read.parquet(str(state / "rejected")).collect()
    assert [(r["client_id"], r["file_name"]) for r in rejects] == [("broken", "north/telephoneEvents-16_03_2026.csv")] and rejects[0]["reason"]
