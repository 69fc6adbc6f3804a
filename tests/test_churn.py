"""Churn scores: better than simple orderings, calibrated, and blind to a client's own outcome."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from activity_segments.operators import churn
from activity_segments.plans import contracts, inputs
from tests.conftest import data_root

DAY, HORIZON = dt.date(2026, 3, 29), dt.date(2026, 6, 29)


def ranking_quality(rows, value) -> float:
    """The chance that a random leaver has a higher value than a random stayer; equal ones count half."""
    ordered = sorted(rows, key=value)
    rank, at, total = {}, 0, 0.0
    while at < len(ordered):
        end = at
        while end < len(ordered) and value(ordered[end]) == value(ordered[at]):
            end += 1
        total += (at + end + 1) / 2 * sum(r["leaves"] for r in ordered[at:end])
        at = end
    leavers = sum(r["leaves"] for r in rows)
    return (total - leavers * (leavers + 1) / 2) / (leavers * (len(rows) - leavers))


def test_scores_beat_simple_orderings_and_are_calibrated(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = contracts.churn_scores(spark, folder).collect()
    events = {r["client_id"]: r["count"] for r in inputs.accepted_events(spark, folder).groupBy("client_id").count().collect()}
    leavers = sum(r["leaves"] for r in rows)
    assert len(rows) >= 1000 and leavers >= 100 and len({r["client_id"] for r in rows}) == len(rows)
    quality = ranking_quality(rows, lambda r: r["score"])
    assert quality > ranking_quality(rows, lambda r: -events.get(r["client_id"], 0)) + 0.01
    assert quality > ranking_quality(rows, lambda r: -r["tenure_days"]) + 0.01
    assert abs(sum(r["score"] for r in rows) / len(rows) - leavers / len(rows)) < 0.03


def made_up_periods(spark, end_of_first: dt.date | None):
    """Contracts of 60 made-up clients, every third of which leaves."""
    rows = [(f"{i:07d}A", dt.date(2020 + i % 6, 1, 1), dt.date(2026, 5, 1) if i % 3 == 0 else None, ("Prepaid", "Yearly", None)[i % 3]) for i in range(60)]
    rows[0] = (*rows[0][:2], end_of_first, rows[0][3])
    return spark.createDataFrame(rows, "client_id string, start_date date, end_date date, plan string")


def test_own_outcome_leaves_own_score_unchanged(spark, tmp_path):
    events = spark.range(500).select(
        F.format_string("%07dA", F.col("id") % 40).alias("client_id"), F.lit("A01").alias("antenna_id"),
        F.expr("timestamp_ntz'2026-03-16 00:00:00' + make_interval(0, 0, 0, 0, cast(id % 300 as int))").alias("ts"),
    )
    scores = []
    for number, end in enumerate((None, dt.date(2026, 4, 2))):
        features = churn.client_features(events, made_up_periods(spark, end), DAY, HORIZON)
        scores.append({r["client_id"]: r for r in churn.churn_scores(features, str(tmp_path / f"model{number}")).collect()})
    first, second = (s["0000000A"] for s in scores)
    assert (first["leaves"], second["leaves"]) == (False, True) and first["score"] == second["score"]
    assert len(scores[0]) == 60 and all(0 <= r["score"] <= 1 for r in scores[0].values())


def test_without_leavers_or_clients(spark, tmp_path):
    events = spark.createDataFrame([], "client_id string, antenna_id string, ts timestamp_ntz")
    staying = made_up_periods(spark, None).withColumn("end_date", F.lit(None).cast("date"))
    for periods, expected in ((staying, 60), (staying.limit(0), 0), (staying.limit(1), 1)):
        rows = churn.churn_scores(churn.client_features(events, periods, DAY, HORIZON), str(tmp_path / "unused")).collect()
        assert len(rows) == expected and {r["score"] for r in rows} <= {0.0, 0.5}
