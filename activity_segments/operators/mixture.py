"""Soft segments: how firmly each profile belongs to its segment.

A mixture model: a profile comes from one of k segments, chosen by their shares,
and each slot is active with a probability of its own in each segment. Shares and
probabilities are fitted by expectation-maximisation, which never lowers the
likelihood. Profiles with the same slots have the same memberships, so the steps
run over distinct slot sets weighted by their number of profiles. A step sends k x 169
totals to the driver, whatever the number of profiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments import SLOTS
from activity_segments.functions.slots import WORDS
from activity_segments.operators.kmeans import Centres, member_stats, slot_matrix
from activity_segments.operators.profiles import PAIR

SETTLED = 0.002
LEAST_CHANCE = 1e-12


@dataclass(frozen=True)
class Mixture:
    """Shares of the segments, and the probability of each slot in each of them (k x 168)."""

    shares: np.ndarray
    slots: np.ndarray
    log_likelihood: float | None = None

    @property
    def k(self) -> int:
        return len(self.shares)

    def memberships(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of 0/1 profiles the probability of each segment, and the log-likelihood of each row."""
        chance = np.clip(self.slots, LEAST_CHANCE, 1 - LEAST_CHANCE)
        joint = bits @ np.log(chance / (1 - chance)).T + np.log(1 - chance).sum(axis=1) + np.log(np.maximum(self.shares, 1e-300))
        top = joint.max(axis=1, keepdims=True)
        total = top + np.log(np.exp(joint - top).sum(axis=1, keepdims=True))
        return np.exp(joint - total), total[:, 0]

    def table(self, spark: SparkSession) -> DataFrame:
        """Rows (segment, share, slot, probability) for saving."""
        rows = [(c, float(self.shares[c]), j, float(self.slots[c, j])) for c in range(self.k) for j in range(SLOTS)]
        return spark.createDataFrame(rows, "segment int, share double, slot int, probability double")

    @staticmethod
    def from_table(table: DataFrame) -> Mixture:
        rows = table.orderBy("segment", "slot").collect()
        return Mixture(np.array([r["share"] for r in rows[::SLOTS]]), np.array([r["probability"] for r in rows]).reshape(-1, SLOTS))


def mixture_of(patterns: DataFrame, centres: Centres) -> Mixture:
    """Shares and slot probabilities of the profiles nearest to each centre."""
    stats = member_stats(patterns, [centres])[0]
    profiles = sum(s.count for s in stats)
    return Mixture(np.array([s.count / profiles for s in stats]), np.array([np.array(s.sums) / max(s.count, 1) for s in stats]))


def _step(patterns: DataFrame, model: Mixture, before: Mixture | None) -> tuple[Mixture, float, float]:
    """The model fitted to the memberships under ``model``, the log-likelihood of ``model``, and the largest change of a membership since ``before``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, likelihood, change = np.zeros((model.k, SLOTS + 1)), 0.0, 0.0
        for batch in batches:
            bits, weight = slot_matrix(batch)
            if not len(bits):
                continue
            own, logs = model.memberships(bits)
            totals += (own * weight[:, None]).T @ np.c_[bits, np.ones(len(bits))]
            likelihood += float(logs @ weight)
            change = max(change, float(np.abs(own - before.memberships(bits)[0]).max())) if before else 1.0
        yield pa.RecordBatch.from_pylist([{"cells": [*totals.ravel(), likelihood], "change": change}], pa.schema([("cells", pa.list_(pa.float64())), ("change", pa.float64())]))

    parts = patterns.select("slots", "weight").mapInArrow(partial, "cells array<double>, change double")
    rows = parts.select("change", F.posexplode("cells").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"), F.max("change").alias("change"))
    found = sorted(rows.collect(), key=lambda r: r["cell"])
    totals = np.array([r["value"] for r in found[:-1]]).reshape(model.k, SLOTS + 1)
    counts = totals[:, -1]
    slots = np.where(counts[:, None] > 0, totals[:, :-1] / np.maximum(counts, 1e-300)[:, None], model.slots)
    return Mixture(counts / counts.sum(), slots), found[-1]["value"], found[0]["change"]


def fit_mixture(patterns: DataFrame, start: Mixture, settled: float = SETTLED, most_steps: int = 1000) -> Mixture:
    """Refit ``start`` until no membership changes by more than ``settled`` from one step to the next.

    ``log_likelihood`` of the result is that of all profiles together.
    """
    before, model = None, start
    for _ in range(most_steps):
        fitted, likelihood, change = _step(patterns, model, before)
        before, model = Mixture(model.shares, model.slots, likelihood), fitted
        if change <= settled:
            break
    return before


def information_criterion(model: Mixture, profiles: int) -> float:
    """Bayesian information criterion: lower is better; each further segment must earn its 169 parameters."""
    return model.k * (SLOTS + 1) * math.log(profiles) - 2 * model.log_likelihood


def memberships(profiles: DataFrame, patterns: DataFrame, model: Mixture) -> DataFrame:
    """One row per profile and segment with its ``membership``, the probability that the profile belongs to it."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = model.memberships(slot_matrix(batch)[0])[0]
            yield pa.RecordBatch.from_arrays([*(batch.column(w) for w in WORDS), pa.array(own.tolist(), pa.list_(pa.float64()))], [*WORDS, "shares"])

    found = patterns.select(*WORDS, "slots", "weight").mapInArrow(weigh, "w0 long, w1 long, w2 long, shares array<double>")
    rows = profiles.join(found, list(WORDS)).select(*PAIR, F.posexplode("shares").alias("segment", "membership"))
    return rows.select(*PAIR, "segment", "membership")
