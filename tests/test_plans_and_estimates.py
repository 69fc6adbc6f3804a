"""Physical plans stay in the JVM and shuffle once where they should; estimates stay within their bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from activity_segments.operators import activity, profiles
from activity_segments.plans import inputs
from activity_segments.plans import activity as activity_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _events(spark):
    # made-up events for the test
    rows = [(f"{i % 50:07d}A", f"A{i % 7:02d}", dt.datetime(2026, 3, 16) + dt.timedelta(minutes=37 * i)) for i in range(2000)]
    return spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz").repartition(4)


def test_profiles_shuffle_once_on_the_pair_and_stay_in_the_jvm(spark):
    events = spark.createDataFrame(
        [("0000001A", "A01", dt.datetime(2026, 3, 16, 9))], "client_id string, antenna_id string, ts timestamp_ntz"
    )
    plan = _plan(profiles.active_slots(events))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_validation_runs_without_python(spark, small_data):
    plan = _plan(inputs.accepted_events(spark, small_data).groupBy("antenna_id").count())
    assert "Python" not in plan and "ArrowEval" not in plan


def test_approximate_distinct_clients_within_five_percent(spark, small_data):
    events = inputs.accepted_events(spark, small_data)
    exact = {r["antenna_id"]: r["n"] for r in events.groupBy("antenna_id").agg(F.count_distinct("client_id").alias("n")).collect()}
    for r in activity.approx_distinct_clients_per_antenna(events).collect():
        assert abs(r["clients"] - exact[r["antenna_id"]]) <= 0.05 * exact[r["antenna_id"]]
    slots = activity_jobs.approx_distinct_clients_per_slot(spark, small_data).collect()
    by_slot = events.groupBy((F.weekday("ts") * 24 + F.hour("ts")).alias("slot")).agg(F.count_distinct("client_id").alias("n"))
    exact = {r["slot"]: r["n"] for r in by_slot.collect()}
    assert sorted(r["slot"] for r in slots) == list(range(168))
    assert all(abs(r["clients"] - exact.get(r["slot"], 0)) <= 0.05 * exact.get(r["slot"], 0) for r in slots)


def test_pair_quantiles_are_ranks_within_one_percent(spark):
    events = _events(spark)
    out = {r["q"]: r for r in activity.approx_pair_event_quantiles(events).collect()}
    per_pair = sorted(r["n"] for r in events.groupBy("client_id", "antenna_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(per_pair)
    for q, row in out.items():
        assert row["pairs"] == n
        below = sum(1 for v in per_pair if v < row["events_q"])
        at_most = sum(1 for v in per_pair if v <= row["events_q"])
        assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_heavy_hitters_keep_every_client_above_one_percent(spark, small_data):
    events = inputs.accepted_events(spark, small_data)
    total = events.count()
    counts = {r["client_id"]: r["n"] for r in events.groupBy("client_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {r["client_id"]: r for r in activity.heavy_hitter_clients(events).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(found)
    assert all(counts[c] >= 0.005 * total for c in found)
    assert all(abs(r["events"] - counts[c]) <= 0.001 * total for c, r in found.items())
