"""Deterministic k-means over 0/1 hour-of-week profiles (Lloyd's algorithm).

The result does not depend on input order or partitioning:

* Start: the first k profiles with pairwise different slot sets, in ascending
  (client_id, antenna_id) order, are centres 0..k-1.
* Each iteration assigns every profile to its nearest centre by squared
  Euclidean distance (ties within 1e-9 relative go to the lower index) and
  moves each centre to the mean of its members; a centre without members stays.

Design for scale. Profiles with the same slot set always land in the same
cluster, so iterations run over *patterns*: distinct slot sets with their
profile count as a weight. A centre is held exactly as integers, its member
count ``n`` and per-slot counts ``S[j]``; the squared distance from a profile
with ``m`` active slots is ``m - 2*dot/n + Q/n/n`` with ``dot`` the sum of
``S[j]`` over its slots and ``Q = sum(S[j]^2)``. Only these k x 168 integers
travel to the Spark driver, once per iteration, so the plan never grows with
the iteration count and nothing proportional to the data is collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from activity_segments import SLOTS
from activity_segments.functions.slots import WORDS, mask_active, mask_slots
from activity_segments.functions.text import computed_once

TIE_TOLERANCE = 1e-9
COUNT_SLOT = -1

CENTRE_SCHEMA = StructType(
    [
        StructField("cluster", IntegerType(), False),
        StructField("slot", IntegerType(), False),
        StructField("value", DoubleType(), False),
        StructField("members", LongType(), False),
        StructField("size", LongType(), False),
        StructField("total", LongType(), False),
    ]
)


def slot_sum_sql(slots: str, weights: tuple[int, ...]) -> str:
    """SQL for the sum of ``weights[j]`` over the slots j in the array column ``slots`` (a sparse dot product).

    The weights are one array literal written as SQL text: one expression to
    parse instead of one API call per slot.
    """
    table = ", ".join(f"{int(w)}L" for w in weights)
    return f"aggregate({slots}, 0L, (acc, j) -> acc + get(array({table}), j))"


def _double(x: float) -> str:
    """A DOUBLE literal in SQL text."""
    return f"{float(x)!r}D"


def slot_sum(slots: str, weights: tuple[int, ...]) -> Column:
    return F.expr(slot_sum_sql(slots, weights))


class NotEnoughProfiles(ValueError):
    """Raised when fewer distinct profiles exist than clusters are asked for."""


@dataclass(frozen=True)
class Centre:
    """A centre as the mean of ``size`` 0/1 profiles whose per-slot counts are ``sums``.

    ``members`` is the number of profiles assigned to it in the last iteration
    (0 when it kept an earlier position).
    """

    size: int
    sums: tuple[int, ...]
    members: int = 0

    @property
    def square_norm_times_size2(self) -> int:
        return sum(s * s for s in self.sums)

    def values(self) -> list[float]:
        return [s / self.size for s in self.sums]


@dataclass(frozen=True)
class Centres:
    """An ordered set of centres: cluster i is ``centres[i]``."""

    centres: tuple[Centre, ...]

    @property
    def k(self) -> int:
        return len(self.centres)

    def distances(self, slots: str = "slots", active: str = "active") -> Column:
        """ARRAY<DOUBLE> of squared distances from a 0/1 profile to every centre.

        For a centre of ``n`` profiles with per-slot counts S and Q = sum(S^2),
        the distance from a profile with ``m`` active slots is
        ``(m*n^2 - 2*n*dot + Q) / n^2`` with ``dot`` the sum of S over the
        profile's slots. The numerator is an exact integer at every size (a
        long where it fits in 63 bits, else a decimal), so equal distances tie
        and ties break by key, never by rounding noise.
        """
        out = []
        for c in self.centres:
            n, q = c.size, c.square_norm_times_size2
            dot = slot_sum_sql(slots, c.sums)
            if SLOTS * n * n + q < 2**62:
                out.append(f"(CAST({active} AS BIGINT) * {n * n}L - {2 * n}L * {dot} + {q}L) / {_double(n * n)}")
            else:
                exact = f"CAST({active} AS DECIMAL(9, 0)) * {n * n}BD - {2 * n}BD * CAST({dot} AS DECIMAL(19, 0)) + {q}BD"
                out.append(f"CAST({exact} AS DOUBLE) / {_double(n * n)}")
        return F.expr(f"array({', '.join(out)})")

    def nearest_to(self, bits: np.ndarray) -> np.ndarray:
        """The nearest centre of every row of a 0/1 matrix: the distances and ties of :meth:`distances` and :func:`nearest`."""
        active = bits.sum(axis=1).astype(np.int64)
        dots = (bits @ np.array([c.sums for c in self.centres], dtype=float).T).astype(np.int64)
        found = np.empty(dots.shape)
        for i, c in enumerate(self.centres):
            n, q = c.size, c.square_norm_times_size2
            exact = np.int64 if SLOTS * n * n + q < 2**62 else object
            found[:, i] = (active.astype(exact) * (n * n) - dots[:, i].astype(exact) * (2 * n) + q).astype(float) / float(n * n)
        least = found.min(axis=1, keepdims=True)
        return (found <= least + np.abs(least) * TIE_TOLERANCE).argmax(axis=1)

    def table_rows(self) -> list[tuple]:
        rows = []
        for i, c in enumerate(self.centres):
            for j, s in enumerate(c.sums):
                rows.append((i, j, s / c.size, c.members, c.size, s))
        return rows

    def table(self, spark) -> DataFrame:
        """One row per (cluster, slot): value, members, and the exact size and per-slot total."""
        return spark.createDataFrame(self.table_rows(), CENTRE_SCHEMA)

    @staticmethod
    def from_table(table: DataFrame) -> "Centres":
        """Rebuild centres from a saved centre table (k x 168 rows, collected)."""
        rows = table.select("cluster", "slot", "members", "size", "total").collect()
        k = max(r["cluster"] for r in rows) + 1
        sums = [[0] * SLOTS for _ in range(k)]
        size = [1] * k
        members = [0] * k
        for r in rows:
            sums[r["cluster"]][r["slot"]] = int(r["total"])
            size[r["cluster"]] = int(r["size"])
            members[r["cluster"]] = int(r["members"])
        return Centres(tuple(Centre(size[i], tuple(sums[i]), members[i]) for i in range(k)))


def nearest(distances: Column) -> Column:
    """Index of the smallest distance; values within 1e-9 relative of it tie to the lower index.

    ``distances`` should be a column reference (see :func:`assign`): the
    expression is read once per centre.
    """
    close = F.transform(
        distances, lambda d: d <= F.array_min(distances) + F.abs(F.array_min(distances)) * TIE_TOLERANCE
    )
    return (F.array_position(close, F.lit(True)) - 1).cast("int")


def assign(profiles: DataFrame, centres: Centres, slots: str = "slots", active: str = "active") -> DataFrame:
    """Add ``prediction`` (nearest centre) and ``distance`` (its squared distance).

    The distance vector is computed once per row (a generator output is not
    substituted into the expressions that read it).
    """
    with_d = profiles.select("*", computed_once(centres.distances(slots, active)).alias("_d"))
    return with_d.withColumn("prediction", nearest(F.col("_d"))).withColumn(
        "distance", F.get(F.col("_d"), F.col("prediction"))
    ).drop("_d")


def profile_patterns(profiles: DataFrame) -> DataFrame:
    """Distinct slot sets of ``profiles`` (mask words ``w0..w2``, client_id, antenna_id).

    Output: mask words, ``slots``, ``active``, ``weight`` (profiles sharing the
    set) and ``first_key``, the smallest (client_id, antenna_id) holding it.
    """
    grouped = profiles.groupBy(*WORDS).agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct("client_id", "antenna_id")).alias("first_key")
    )
    return grouped.select(*WORDS, mask_slots().alias("slots"), mask_active().alias("active"), "weight", "first_key")


def start_centres(patterns: DataFrame, k: int) -> Centres:
    """The first ``k`` distinct profiles in (client_id, antenna_id) order, as centres 0..k-1."""
    if k < 1:
        raise ValueError("k must be at least 1")
    first = patterns.orderBy("first_key").limit(k).select("slots").collect()
    if len(first) < k:
        raise NotEnoughProfiles(f"k-means needs at least k={k} distinct profiles, found {len(first)}")
    centres = []
    for row in first:
        bits = [0] * SLOTS
        for s in row["slots"]:
            bits[s] = 1
        centres.append(Centre(1, tuple(bits), 0))
    return Centres(tuple(centres))


@dataclass(frozen=True)
class ClusterStats:
    """The members of one cluster: their number, per-slot counts and total active slots."""

    count: int
    sums: tuple[int, ...]
    active: int


def slot_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The profiles of a batch as a 0/1 matrix with a column per slot, and their weights."""
    slots = batch.column("slots")
    row = np.repeat(np.arange(batch.num_rows), slots.value_lengths().to_numpy(zero_copy_only=False))
    bits = np.zeros((batch.num_rows, SLOTS))
    bits[row, slots.flatten().to_numpy()] = 1
    return bits, batch.column("weight").to_numpy()


def member_stats(patterns: DataFrame, models: list[Centres]) -> list[list[ClusterStats]]:
    """Assign every pattern to its nearest centre in each model and add up the members per cluster.

    Each task multiplies its profiles with all centres as matrices and returns
    one row of totals per cluster, however many profiles it has read.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((m.k, SLOTS + 1), dtype=np.int64) for m in models]
        for batch in batches:
            bits, weight = slot_matrix(batch)
            marks = np.c_[bits, np.ones(len(bits))] * weight[:, None]
            for model, total in zip(models, totals):
                members = np.arange(model.k)[:, None] == model.nearest_to(bits)
                total += (members.astype(float) @ marks).astype(np.int64)
        rows = [{"model": g, "cluster": i, "totals": t} for g, total in enumerate(totals) for i, t in enumerate(total.tolist())]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("model", pa.int32()), ("cluster", pa.int32()), ("totals", pa.list_(pa.int64()))])
        )

    parts = patterns.select("slots", "weight").mapInArrow(partial, "model int, cluster int, totals array<long>")
    rows = (
        parts.select("model", "cluster", F.posexplode("totals").alias("slot", "n"))
        .groupBy("model", "cluster", "slot")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    found = [np.zeros((m.k, SLOTS + 1), dtype=np.int64) for m in models]
    for r in rows:
        found[r["model"]][r["cluster"], r["slot"]] = r["n"]
    return [[ClusterStats(t[-1], tuple(t[:-1]), sum(t[:-1])) for t in total.tolist()] for total in found]


def _moved(old: Centres, stats: list[ClusterStats]) -> Centres:
    return Centres(tuple(
        Centre(s.count, s.sums, s.count) if s.count else Centre(c.size, c.sums, 0) for c, s in zip(old.centres, stats)
    ))


def lloyd(patterns: DataFrame, models: list[Centres], iterations: int) -> list[Centres]:
    """Run ``iterations`` Lloyd steps for several independent models in lockstep.

    Each step is one pass over the patterns for all models still moving. A step
    is a deterministic function of the centres, so a model whose centres did
    not change has converged and is left out of later steps; the loop ends
    early once every model has converged.
    """
    current = list(models)
    moving = list(range(len(current)))
    for _ in range(iterations):
        if not moving:
            break
        still = []
        for g, stats in zip(moving, member_stats(patterns, [current[g] for g in moving])):
            moved = _moved(current[g], stats)
            if moved != current[g]:
                still.append(g)
            current[g] = moved
        moving = still
    return current


def clustering_cost(centres: Centres, stats: list[ClusterStats]) -> float:
    """Sum of squared distances from all members to their centres, from exact integers."""
    return math.fsum(
        (c.size**2 * s.active - 2 * c.size * sum(map(mul, c.sums, s.sums)) + c.square_norm_times_size2 * s.count) / c.size**2
        for c, s in zip(centres.centres, stats)
    )


def _silhouettes(bits: np.ndarray, own: np.ndarray, stats: list[ClusterStats]) -> np.ndarray:
    """Silhouettes of profiles in clusters ``own``, as :func:`silhouette_column` states them."""
    counts = np.array([s.count for s in stats], dtype=float)
    dots = bits @ np.array([s.sums for s in stats], dtype=float).T
    sums = bits.sum(axis=1)[:, None] * counts + np.array([s.active for s in stats], dtype=float) - 2 * dots
    mine = np.arange(len(stats)) == own[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = sums[mine] / (counts[own] - 1)
        b = np.where(mine | (counts == 0), np.inf, sums / counts).min(axis=1)
        return np.where((counts[own] <= 1) | (a == b), 0.0, (b - a) / np.maximum(a, b))


def mean_silhouettes(patterns: DataFrame, models: list[Centres], stats: list[list[ClusterStats]]) -> list[float | None]:
    """The mean silhouette of all profiles in each model; None where fewer than two clusters have members."""
    scored = [g for g, own in enumerate(stats) if sum(s.count > 0 for s in own) > 1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(scored, 0.0)
        for batch in batches:
            bits, weight = slot_matrix(batch)
            for g in scored:
                totals[g] += float(_silhouettes(bits, models[g].nearest_to(bits), stats[g]) @ weight)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.float64())], names=["model", "total"]
        )

    parts = patterns.select("slots", "weight").mapInArrow(partial, "model int, total double")
    found = {r["model"]: r["total"] for r in parts.groupBy("model").agg(F.sum("total").alias("total")).collect()}
    return [found[g] / sum(s.count for s in own) if g in found else None for g, own in enumerate(stats)]


def fit(patterns: DataFrame, k: int, iterations: int) -> Centres:
    """Fit one model: deterministic start, then ``iterations`` Lloyd steps."""
    return lloyd(patterns, [start_centres(patterns, k)], iterations)[0]


def cluster_stats(assigned: DataFrame, k: int) -> list[ClusterStats]:
    """The members of clusters 0..k-1 in assigned patterns (empty clusters have count 0).

    One aggregation: each pattern adds its weight to every one of its slots and
    to a pseudo-slot that counts members. At most k x 169 rows come back.
    """
    marks = F.concat(F.col("slots"), F.array(F.lit(COUNT_SLOT)))
    rows = assigned.select("prediction", "weight", F.explode(marks).alias("slot")).groupBy("prediction", "slot").agg(F.sum("weight").alias("n"))
    totals = [[0] * (SLOTS + 1) for _ in range(k)]
    for r in rows.collect():
        totals[r["prediction"]][r["slot"]] = int(r["n"])
    return [ClusterStats(t[COUNT_SLOT], tuple(t[:SLOTS]), sum(t[:SLOTS])) for t in totals]


def silhouette_column(stats: list[ClusterStats], slots: str = "slots", active: str = "active", prediction: str = "prediction") -> Column:
    """Silhouette of each profile under squared Euclidean distance, in closed form.

    For cluster C with n members, per-slot counts S and total active slots P,
    the summed squared distance from a profile (m active slots) to all its
    members is ``n*m + P - 2*dot`` with ``dot`` the sum of S over the profile's
    slots: exact integers, so no pairwise comparison is needed. The own
    cluster's sum is divided by n - 1 (the profile itself is at distance 0).
    Null when fewer than two clusters have members.
    """
    nonempty = [i for i, s in enumerate(stats) if s.count > 0]
    if len(nonempty) < 2:
        return F.lit(None).cast("double")
    m = F.col(active).cast("long")
    sums = {}
    for i in nonempty:
        dot = slot_sum(slots, stats[i].sums)
        sums[i] = m * stats[i].count + F.lit(stats[i].active) - dot * 2
    pred = F.col(prediction)
    own_n = F.element_at(F.array(*(F.lit(s.count) for s in stats)), pred + 1)
    own_sum = F.coalesce(*(F.when(pred == i, sums[i]) for i in nonempty))
    a = F.try_divide(own_sum, own_n - 1)
    others = [F.when(pred != i, F.try_divide(sums[i], F.lit(stats[i].count))) for i in nonempty]
    b = F.least(*others)
    return F.when((own_n <= 1) | (a == b), F.lit(0.0)).otherwise(F.try_divide(b - a, F.greatest(a, b)))
