"""Deterministic k-means, its metrics and the MLlib segment model on small made-up profiles."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from activity_segments.operators import evaluation, kmeans, mixture, mllib_segments
from activity_segments.operators.segments import k_sweep, segment_profiles

MONDAY = dt.datetime(2026, 3, 16)


def _events(spark, profiles):
    """Events giving each (client, antenna) exactly the listed slots (made-up rows for the test)."""
    rows = [(c, a, MONDAY + dt.timedelta(hours=s, minutes=7)) for (c, a), slots in profiles.items() for s in slots]
    return spark.createDataFrame(rows, "client_id string, antenna_id string, ts timestamp_ntz")


FOUR = {
    ("0000001A", "A01"): [9, 10],
    ("0000002B", "A01"): [9, 10, 11],
    ("0000003C", "A02"): [20, 21],
    ("0000004D", "A02"): [20, 21, 22],
}


def test_silhouette_matches_the_pairwise_definition(spark):
    seg = segment_profiles(_events(spark, FOUR), k=2, iterations=1)
    got = {(r["client_id"]): r["prediction"] for r in seg.assignments().collect()}
    assert got["0000001A"] == got["0000002B"] != got["0000003C"] == got["0000004D"]
    value = evaluation.silhouette(seg.pattern_assignments(), 2).first()["silhouette"]
    assert value == pytest.approx(0.797980, abs=1e-6)
    given = spark.createDataFrame(
        [([9, 10], 2, 0), ([9, 10, 11], 3, 0), ([20, 21], 2, 1)], "slots array<int>, active int, prediction int"
    )
    assert evaluation.silhouette(given, 2).first()["silhouette"] == pytest.approx(0.516667, abs=1e-6)


def _centre(size, counts):
    sums = [0] * 168
    for slot, n in counts.items():
        sums[slot] = n
    return kmeans.Centre(size, tuple(sums), size)


def test_rms_distance_to_the_means(spark):
    means = kmeans.Centres((_centre(2, {9: 2, 10: 2, 11: 1}), _centre(2, {20: 2, 21: 2, 22: 1})))
    profiles = spark.createDataFrame(
        [(c, a, slots, len(slots)) for (c, a), slots in FOUR.items()],
        "client_id string, antenna_id string, slots array<int>, active int",
    )
    assigned = kmeans.assign(profiles, means)
    row = evaluation.rms_distance(assigned).first()
    assert row["rms"] == pytest.approx(0.5) and row["profiles"] == 4 and row["cost"] == pytest.approx(1.0)
    assert sorted(r["prediction"] for r in assigned.collect()) == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "table, purity, matched",
    [([[5, 0], [0, 5]], 1.0, 1.0), ([[135, 15], [15, 135]], 0.9, 0.9), ([[6, 1], [3, 2]], 0.75, 0.5)],
)
def test_purity(spark, table, purity, matched):
    rows = [(c, f"A0{j + 1}", n) for c, counts in enumerate(table) for j, n in enumerate(counts)]
    contingency = spark.createDataFrame(rows, "prediction int, label string, profiles bigint")
    label_map = evaluation.cluster_label_map(contingency, 2)
    got = evaluation.cluster_purity(contingency, label_map).first()
    assert got["purity"] == pytest.approx(purity) and got["matched_purity"] == pytest.approx(matched)
    assert got["matched_purity"] <= got["purity"] <= 1


def test_label_map_credits_each_label_once(spark):
    rows = [(0, "A01", 6), (0, "A02", 1), (1, "A01", 3), (1, "A02", 2)]
    contingency = spark.createDataFrame(rows, "prediction int, label string, profiles bigint")
    got = sorted(tuple(r) for r in evaluation.cluster_label_map(contingency, 2).collect())
    assert got == [(0, "A01", 6), (1, None, 0)]


def test_result_does_not_depend_on_partitioning(spark):
    many = {(f"{i:07d}X", f"A{i % 5:02d}"): sorted({(i * 7) % 168, (i * 13) % 168, (i * 31) % 24 + 48}) for i in range(60)}
    events = _events(spark, many)
    one = segment_profiles(events.coalesce(1), k=3, iterations=3)
    spread = segment_profiles(events.repartition(7), k=3, iterations=3)
    assert one.centres == spread.centres
    a = sorted(tuple(r) for r in one.assignments().select("client_id", "antenna_id", "prediction", "distance").collect())
    b = sorted(tuple(r) for r in spread.assignments().select("client_id", "antenna_id", "prediction", "distance").collect())
    assert a == b


def test_start_uses_first_distinct_profiles(spark):
    dup = {("0000001A", "A01"): [1, 2], ("0000001A", "A02"): [1, 2], ("0000002B", "A01"): [5]}
    seg = segment_profiles(_events(spark, dup), k=2, iterations=0)
    starts = [tuple(j for j, s in enumerate(c.sums) if s) for c in seg.centres.centres]
    assert starts == [(1, 2), (5,)]


def test_too_few_distinct_profiles_fail_clearly(spark):
    same = {("0000001A", "A01"): [3], ("0000002B", "A01"): [3]}
    with pytest.raises(kmeans.NotEnoughProfiles):
        segment_profiles(_events(spark, same), k=2, iterations=1)
    with pytest.raises(kmeans.NotEnoughProfiles):
        mllib_segments.fit_segments(_events(spark, same), k=2, max_iter=1, seed=1)


def test_one_cluster_has_no_silhouette(spark):
    assigned = spark.createDataFrame([([1, 2], 2, 0), ([3], 1, 0)], "slots array<int>, active int, prediction int")
    assert evaluation.silhouette(assigned, 2).first()["silhouette"] is None


def test_k_sweep_skips_k_without_enough_profiles(spark):
    seg = segment_profiles(_events(spark, FOUR), k=2, iterations=1)
    rows = {r["k"]: r for r in k_sweep(seg.patterns, range(2, 9), 3).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[4]["cost"] == pytest.approx(0.0) and rows[4]["nonempty"] == 4


def test_k_sweep_matches_pairwise_distances(spark):
    many = {(f"{i:07d}X", f"A{i % 3:02d}"): sorted({i * 5 % 24, i * i % 30, 40 + i % 7}) for i in range(60)}
    many[("9000000X", "A00")] = many[("0000001X", "A01")]
    profiles = [frozenset(many[key]) for key in sorted(many)]
    vectors = [[Fraction(slot in p) for slot in range(50)] for p in profiles]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    found = {r["k"]: r for r in k_sweep(segment_profiles(_events(spark, many)).patterns, range(2, 9), 10).collect()}
    assert sorted(found) == list(range(2, 9))
    for k, row in found.items():
        centres = [[Fraction(slot in p) for slot in range(50)] for p in list(dict.fromkeys(profiles))[:k]]
        nearest = lambda v: min(range(k), key=lambda c: (far(v, centres[c]), c))
        for _ in range(10):
            own = [nearest(v) for v in vectors]
            groups = [[v for v, c in zip(vectors, own) if c == i] for i in range(k)]
            centres = [[sum(column) / len(g) for column in zip(*g)] if g else c for g, c in zip(groups, centres)]
        own = [nearest(v) for v in vectors]
        assert row["cost"] == pytest.approx(float(sum(far(v, centres[c]) for v, c in zip(vectors, own))))
        assert row["nonempty"] == len(set(own))
        total = 0.0
        for i, v in enumerate(vectors):
            spans = {c: [far(v, w) for j, w in enumerate(vectors) if own[j] == c and j != i] for c in set(own)}
            if spans[own[i]]:
                a = sum(spans[own[i]]) / len(spans[own[i]])
                b = min(sum(d) / len(d) for c, d in spans.items() if c != own[i])
                total += float((b - a) / max(a, b)) if a != b else 0.0
        assert row["silhouette"] == pytest.approx(total / len(vectors))


def test_mllib_members_are_behind_each_centre(spark):
    many = {(f"{i:07d}X", f"A{i % 3:02d}"): [(i * 5) % 168, (i * 11) % 168, 9 + i % 4] for i in range(40)}
    fit = mllib_segments.fit_segments(_events(spark, many), k=2, max_iter=1, seed=1)
    members = fit.members()
    assert sum(members) == 40
    for cluster, centre in enumerate(fit.centres()):
        for value in centre:
            assert 0.0 <= value <= 1.0
            assert abs(value * members[cluster] - round(value * members[cluster])) < 1e-6


def test_mllib_model_reloads_with_the_same_predictions(spark, tmp_path):
    many = {(f"{i:07d}X", f"A{i % 3:02d}"): [(i * 5) % 168, (i * 11) % 168] for i in range(30)}
    events = _events(spark, many)
    fit = mllib_segments.fit_segments(events, k=2, max_iter=2, seed=1)
    folder = mllib_segments.save_model(fit, str(tmp_path / "model"))
    loaded = mllib_segments.load_model(folder)
    before = sorted(tuple(r) for r in mllib_segments.score_events(fit.model, events).select("client_id", "antenna_id", "prediction").collect())
    after = sorted(tuple(r) for r in mllib_segments.score_events(loaded, events).select("client_id", "antenna_id", "prediction").collect())
    assert before == after
    same = mllib_segments.score_events(loaded, events).groupBy("slots").agg(F.count_distinct("prediction").alias("n"))
    assert same.where("n > 1").count() == 0


def test_common_profiles_make_a_cluster_of_their_own(spark):
    many = {(f"{i:07d}X", "A01"): [5] for i in range(400)} | {(f"{i:07d}Y", "A02"): [20 + i, 100, 101, 102] for i in range(20)}
    fit = mllib_segments.fit_segments(_events(spark, many), k=2, max_iter=1, seed=1)
    assert [float(slot == 5) for slot in range(168)] in fit.centres()
    assert sorted(fit.members()) == [20, 400]


def test_equal_centres_tie_at_any_size(spark):
    sums = tuple(10**8 if slot in (3, 9, 20) else 10**7 if slot < 60 else 0 for slot in range(168))
    centres = kmeans.Centres((kmeans.Centre(10**8, sums), kmeans.Centre(2 * 10**8, tuple(2 * s for s in sums))))
    row = spark.createDataFrame([([3, 9, 70], 3)], "slots array<int>, active int").select(centres.distances().alias("d")).first()
    assert row["d"][0] == row["d"][1] > 0
    profile = np.array([[float(slot in (3, 9, 70)) for slot in range(168)]])
    assert centres.nearest_to(profile).tolist() == [0]
    assert kmeans.Centres(centres.centres[::-1]).nearest_to(profile).tolist() == [0]


def test_soft_segments_recover_a_mixture(spark, tmp_path):
    # made-up profiles from two segments with known slot probabilities
    rng = np.random.default_rng(4)
    chance = np.where(np.arange(168) < 80, 0.3, 0.02), np.where(np.arange(168) < 80, 0.03, 0.25)
    of = (rng.random(900) < 0.3).astype(int)
    bits = np.array([rng.random(168) < chance[c] for c in of])
    bits[:, 0] |= ~bits.any(axis=1)
    rows = [(f"{i:07d}A", "A01", *(int(sum(1 << int(s) % 56 for s in np.flatnonzero(b) if s // 56 == w)) for w in range(3))) for i, b in enumerate(bits)]
    profiles = spark.createDataFrame(rows, "client_id string, antenna_id string, w0 long, w1 long, w2 long").repartition(3)
    patterns = kmeans.profile_patterns(profiles)
    start = mixture.mixture_of(patterns, kmeans.lloyd(patterns, [kmeans.start_centres(patterns, 2)], 1)[0])
    likelihoods = [mixture.fit_mixture(patterns, start, most_steps=n).log_likelihood for n in (1, 2, 3, 6)]
    model = mixture.fit_mixture(patterns, start)
    likelihoods.append(model.log_likelihood)
    assert all(b >= a - 1e-6 for a, b in zip(likelihoods, likelihoods[1:]))
    found = mixture.memberships(profiles, patterns, model).collect()
    own = {(r["client_id"], r["segment"]): r["membership"] for r in found}
    assert len(found) == len(own) == 1800 and all(abs(own[r[0], 0] + own[r[0], 1] - 1) < 1e-9 for r in rows)
    swap = int(np.argmax(model.slots[:, 0]) != 0)
    assert np.mean([(own[r[0], 1 - swap] > 0.5) == c for r, c in zip(rows, of)]) > 0.97
    alone = mixture.Mixture(np.ones(1), bits.mean(axis=0)[None])
    one = mixture.fit_mixture(patterns, alone)
    assert mixture.information_criterion(model, 900) < mixture.information_criterion(one, 900)
    model.table(spark).write.parquet(str(tmp_path / "model"))
    again = mixture.Mixture.from_table(spark.read.parquet(str(tmp_path / "model")))
    assert np.array_equal(again.slots, model.slots) and np.array_equal(again.shares, model.shares)
