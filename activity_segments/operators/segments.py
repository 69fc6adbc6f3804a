"""Reproducible activity segmentation and the model-selection sweep.

``segment_profiles`` profiles the events once, stores the profiles and their
distinct slot sets (patterns) as written tables, fits deterministic k-means on
the patterns and keeps the final centres. Every later question (assignment,
silhouette, contingency, cost) reuses those stored tables instead of going back
to the raw events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from activity_segments.operators.kmeans import (
    Centre,
    Centres,
    assign,
    clustering_cost,
    lloyd,
    mean_silhouettes,
    member_stats,
    profile_patterns,
    start_centres,
)
from activity_segments.operators.profiles import profiles as build_profiles
from activity_segments.storage import stash


@dataclass
class Segmentation:
    """A fitted segmentation: stored profiles and patterns, and the final centres."""

    profiles: DataFrame
    patterns: DataFrame
    centres: Centres

    @property
    def k(self) -> int:
        return self.centres.k

    def assignments(self) -> DataFrame:
        """Every profile with ``prediction`` and ``distance`` to its centre."""
        return assign(self.profiles, self.centres)

    def pattern_assignments(self) -> DataFrame:
        """Every distinct slot set with its ``weight``, ``prediction`` and ``distance``."""
        return assign(self.patterns, self.centres)


def stored_profiles(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile the events once and store profiles and patterns for repeated passes."""
    return store(build_profiles(events))


def store(built: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store profiles and their patterns for repeated passes."""
    profiles = stash(built, "profiles")
    patterns = stash(profile_patterns(profiles), "patterns")
    return profiles, patterns


def segment_profiles(events: DataFrame, k: int = 2, iterations: int = 1) -> Segmentation:
    """Deterministic k-means segmentation of the (client, antenna) profiles of ``events``."""
    profiles, patterns = stored_profiles(events)
    centres = lloyd(patterns, [start_centres(patterns, k)], iterations)[0]
    return Segmentation(profiles, patterns, centres)


def k_sweep(patterns: DataFrame, ks: range = range(2, 9), iterations: int = 10) -> DataFrame:
    """Cost, silhouette and nonempty clusters for every k in ``ks`` that has k distinct profiles.

    All k are fitted in lockstep: each Lloyd iteration is one pass over the
    patterns for every k at once. The cost follows from the members' totals; the
    silhouette takes one more pass.
    """
    spark = patterns.sparkSession
    first = [r["slots"] for r in patterns.orderBy("first_key").limit(max(ks)).select("slots").collect()]
    usable = [k for k in ks if k <= len(first)]
    if not usable:
        return spark.createDataFrame([], "k int, cost double, silhouette double, nonempty int")
    starts = []
    for k in usable:
        centres = []
        for slots in first[:k]:
            bits = [0] * 168
            for s in slots:
                bits[s] = 1
            centres.append(Centre(1, tuple(bits), 0))
        starts.append(Centres(tuple(centres)))
    finals = lloyd(patterns, starts, iterations)
    stats = member_stats(patterns, finals)
    rows = [
        (model.k, clustering_cost(model, own), silhouette, sum(s.count > 0 for s in own))
        for model, own, silhouette in zip(finals, stats, mean_silhouettes(patterns, finals, stats))
    ]
    return spark.createDataFrame(rows, "k int, cost double, silhouette double, nonempty int")
