"""Activity segments with Spark MLlib: a profiling stage plus k-means, saved and reloaded as one pipeline.

``ActivityProfiler`` is a pipeline stage that turns events into one profile per
(client, antenna) pair with a 168-slot 0/1 feature vector. ``fit_segments``
profiles the events once, stores the profiles, and fits MLlib k-means
(k-means|| start, squared Euclidean distance, no weights or scaling) on all of
them, so that common profiles are as likely to start a cluster as they are
common. The fitted pipeline (profiler and k-means model) scores any event table
and is saved and loaded with the standard ML persistence.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_segments import SLOTS
from activity_segments.functions.dates import hour_of_week
from activity_segments.functions.slots import WORDS, mask_active, mask_slots, mask_vector, slot_mask_aggs
from activity_segments.operators.kmeans import NotEnoughProfiles
from activity_segments.operators.profiles import PAIR
from activity_segments.storage import stash

log = logging.getLogger(__name__)

FILE_PROFILES = 100_000
"""Profiles in a stored file and in a task of k-means; they take a few bytes each when stored and many times that as vectors."""


class ActivityProfiler(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: events (client_id, antenna_id and a timestamp column) to activity profiles.

    Output: client_id, antenna_id, mask words ``w0..w2``, ``slots``, ``active``
    and the feature vector in ``outputCol`` (1.0 for a slot with any event in
    any week). ``inputCol`` names the timestamp column.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "ts", outputCol: str = "features") -> None:
        super().__init__()
        self._setDefault(inputCol="ts", outputCol="features")
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol: str = "ts", outputCol: str = "features") -> "ActivityProfiler":
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slotted = dataset.select(*PAIR, hour_of_week(self.getInputCol()).alias("slot"))
        masks = slotted.groupBy(*PAIR).agg(*slot_mask_aggs("slot"))
        return masks.select(
            *PAIR,
            *WORDS,
            mask_slots().alias("slots"),
            mask_active().alias("active"),
            array_to_vector(mask_vector()).alias(self.getOutputCol()),
        )


def weighted_patterns(profiles: DataFrame, features: str = "features") -> DataFrame:
    """Distinct slot sets of stored profiles with ``weight`` = profiles sharing the set.

    Only the mask words and the weight are stored; slots and vectors, many
    times as long, are rebuilt from them wherever they are used.
    """
    grouped = stash(profiles.groupBy(*WORDS).agg(F.count(F.lit(1)).alias("weight")), "patterns")
    return grouped.select(
        *WORDS,
        mask_slots().alias("slots"),
        mask_active().alias("active"),
        "weight",
        array_to_vector(mask_vector()).alias(features),
    )


@dataclass
class SegmentFit:
    """A fitted segment pipeline and the profiles it was fitted on."""

    model: PipelineModel
    profiles: DataFrame
    patterns: DataFrame
    seed: int

    @property
    def kmeans(self) -> KMeansModel:
        return self.model.stages[-1]

    def centres(self) -> list[list[float]]:
        return [list(map(float, c)) for c in self.kmeans.clusterCenters()]

    def members(self) -> list[int]:
        """Per cluster, the profiles whose mean the centre is after the last iteration.

        MLlib does not report them, so the start of that iteration is
        recovered by a fit with one iteration fewer (the same seed and stored
        profiles give the same start) and the profiles are assigned to it.
        """
        iterations = self.kmeans.summary.numIter
        start = self.kmeans if iterations == 0 else _fit(self.profiles, self.kmeans.getK(), iterations - 1, self.seed)
        counts = start.transform(self.patterns).groupBy("prediction").agg(F.sum("weight").alias("n")).collect()
        members = [0] * self.kmeans.getK()
        for row in counts:
            members[row["prediction"]] = int(row["n"])
        return members

    def centre_rows(self) -> list[tuple[int, int, float, int]]:
        """(cluster, slot, value, members) for every cluster and slot."""
        members = self.members()
        return [
            (i, j, centre[j], members[i]) for i, centre in enumerate(self.centres()) for j in range(SLOTS)
        ]

    def assign(self, profiles: DataFrame | None = None) -> DataFrame:
        """Profiles (default: the fitted ones) with the model's ``prediction``.

        Stored profiles keep only their mask words; the feature vector is
        rebuilt from them on the fly.
        """
        df = self.profiles if profiles is None else profiles
        features = self.kmeans.getFeaturesCol()
        if features not in df.columns:
            df = df.withColumn(features, array_to_vector(mask_vector()))
        return self.kmeans.transform(df)


def _fit(profiles: DataFrame, k: int, max_iter: int, seed: int) -> KMeansModel:
    tasks = -(-profiles.count() // FILE_PROFILES)
    if profiles.rdd.getNumPartitions() < tasks:
        # A task reads many small files at once. The order is fixed, as the start of k-means depends on it.
        profiles = profiles.repartition(tasks, *PAIR).sortWithinPartitions(*PAIR)
    # k-means keeps the vectors of all profiles; assembled, they hold only the active slots where that is shorter.
    vectors = profiles.select(array_to_vector(mask_vector()).alias("slots_of_week"))
    features = VectorAssembler(inputCols=["slots_of_week"], outputCol="features").transform(vectors).select("features")
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(features)


def fit_segments(events: DataFrame, k: int = 2, max_iter: int = 1, seed: int = 1) -> SegmentFit:
    """Profile ``events`` once and fit k-means with ``k``, ``max_iter`` and ``seed`` on all profiles."""
    profiler = ActivityProfiler()
    profiles = stash(profiler.transform(events).drop(profiler.getOutputCol()), "profiles", FILE_PROFILES)
    patterns = weighted_patterns(profiles)
    distinct = patterns.limit(k).count()
    if distinct < k:
        raise NotEnoughProfiles(f"k-means needs at least k={k} distinct profiles, found {distinct}")
    fitted = _fit(profiles, k, max_iter, seed)
    log.info("fitted %d segments in %d iterations", k, fitted.summary.numIter)
    return SegmentFit(PipelineModel(stages=[profiler, fitted]), profiles, patterns, seed)


def save_model(fit: SegmentFit, folder: str) -> str:
    """Save the fitted pipeline (profiler and k-means with their parameters) to a new ``folder``."""
    fit.model.save(folder)
    return folder


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(folder)


def score_events(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Profile ``events`` and give each (client, antenna) pair its nearest saved centre."""
    return model.transform(events).select(*PAIR, "slots", "active", "prediction")


def same_centres(a: PipelineModel, b: PipelineModel) -> bool:
    ca = [list(map(float, c)) for c in a.stages[-1].clusterCenters()]
    cb = [list(map(float, c)) for c in b.stages[-1].clusterCenters()]
    return ca == cb
