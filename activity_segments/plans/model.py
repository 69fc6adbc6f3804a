"""Model jobs over a data folder: fit MLlib segments, score with a saved model, run the full report.

The full report job validates events and subscribers, profiles once, fits
k-means (k = 2, one iteration, seed 1), assigns every profile, joins
demographics, exports ``analysis.csv`` and computes quality metrics over all
profiles (before the join).
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.operators import evaluation, ingest, mllib_segments, report
from activity_segments.operators.kmeans import NotEnoughProfiles, assign, lloyd, profile_patterns, start_centres
from activity_segments.operators.profiles import profiles as build_profiles
from activity_segments.plans import inputs
from activity_segments.sinks.export import export_report as write_single_file
from activity_segments.sources.tables import CLIENT_FIELDS, EVENT_FIELDS, read_delimited_files
from activity_segments.storage import stash, work_folder

log = logging.getLogger(__name__)

K = 2
MAX_ITER = 1
SEED = 1
TRAIN_WEEK = (dt.date(2026, 3, 16), dt.date(2026, 3, 22))
SCORE_WEEK = (dt.date(2026, 3, 23), dt.date(2026, 3, 29))

REPORT_SCHEMA = (
    "clientId string, antennaId string, K int, age int, gender string, nat string, civil string, socioEco string"
)


def fit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the fitted model, one row per (cluster, slot), with the members behind each; the model is saved."""
    fit = mllib_segments.fit_segments(inputs.accepted_events(spark, data_dir), K, MAX_ITER, SEED)
    mllib_segments.save_model(fit, f"{work_folder(spark, 'segment-model')}/model")
    return spark.createDataFrame(fit.centre_rows(), "cluster int, slot int, value double, members bigint")


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = mllib_segments.fit_segments(inputs.accepted_events(spark, data_dir), K, MAX_ITER, SEED)
    return fit.assign().select("client_id", "antenna_id", F.col("prediction").cast("int").alias("prediction"))


def _between(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    start, end = (F.lit(str(day)).cast("timestamp_ntz") for day in (first, last + dt.timedelta(days=1)))
    return events.where((F.col("ts") >= start) & (F.col("ts") < end))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the first week, save, reload from the folder alone, score the second week.

    The reloaded centres are compared with the in-memory ones, so reloaded
    predictions equal in-memory predictions.
    """
    events = inputs.accepted_events(spark, data_dir)
    fit = mllib_segments.fit_segments(_between(events, *TRAIN_WEEK), K, MAX_ITER, SEED)
    folder = mllib_segments.save_model(fit, f"{work_folder(spark, 'segment-model')}/model")
    loaded = mllib_segments.load_model(folder)
    if not mllib_segments.same_centres(fit.model, loaded):
        raise RuntimeError(f"model reloaded from {folder} differs from the fitted one")
    scored = mllib_segments.score_events(loaded, _between(events, *SCORE_WEEK))
    return scored.select("client_id", "antenna_id", F.col("prediction").cast("int").alias("prediction"))


@dataclass
class ReportRun:
    """Where the report went and the quality of the segmentation behind it."""

    path: str
    silhouette: float | None
    purity: float | None
    matched_purity: float | None
    contingency: list[tuple[int, str, int]]


def run_report(events: DataFrame, clients: DataFrame, output: str, name: str | None = None) -> ReportRun:
    """The whole batch job over validated events and subscribers.

    Writes ``analysis.csv`` into the folder ``name`` (or one called by the run
    time) under ``output``, and the metrics beside that folder.
    """
    spark = events.sparkSession
    fit = mllib_segments.fit_segments(events, K, MAX_ITER, SEED)
    scored = fit.assign().select("client_id", "antenna_id", "slots", "active", F.col("prediction").cast("int"))
    assigned = stash(scored, "assignments")  # read by the export and by every metric below
    rows = report.as_report(report.enrich_assignments(assigned, clients))
    path = write_single_file(rows, output, name=name)

    patterns = fit.kmeans.transform(fit.patterns).withColumn("prediction", F.col("prediction").cast("int"))
    sil = evaluation.silhouette(patterns, K).collect()[0]["silhouette"]
    table = evaluation.contingency_table(assigned, K)
    purity = evaluation.cluster_purity(table, evaluation.cluster_label_map(table, K)).collect()[0]
    contingency = [(r["prediction"], r["label"], r["profiles"]) for r in table.orderBy("prediction", "label").collect()]
    run = ReportRun(path, sil, purity["purity"], purity["matched_purity"], contingency)
    metrics = {
        "silhouette": run.silhouette,
        "purity": run.purity,
        "matched_purity": run.matched_purity,
        "contingency": [{"cluster": c, "label": lab, "profiles": n} for c, lab, n in contingency],
    }
    folder = path.rsplit("/", 1)[0]
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.text(f"{folder}-metrics")
    log.info("report %s: silhouette %s, purity %s, matched purity %s", path, sil, run.purity, run.matched_purity)
    return run


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a written report file; report rows hold no nulls, so an empty field is empty text.

    The file is read in parallel, unless a field holds a line break: then only a reader of the whole file finds the rows.
    """
    lines = spark.read.text(path).where(F.col("value").contains('"'))
    plain = F.regexp_replace("value", r"\\.", "")  # without escaped quotes
    goes_on = F.length(plain) % 2 != F.length(F.replace(plain, F.lit('"'))) % 2  # an odd number of quotes
    broken = not lines.where(goes_on).isEmpty()
    return spark.read.options(header=True, sep=";", nullValue="\u0000", multiLine=broken).schema(REPORT_SCHEMA).csv(path)


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job and return the report rows as written."""
    events, clients = inputs.accepted_events(spark, data_dir), inputs.accepted_clients(spark, data_dir)
    return read_report(spark, run_report(events, clients, work_folder(spark, "reports")).path)


def report_from_files(spark: SparkSession, event_folder: str, client_folder: str, output: str, name: str | None = None) -> DataFrame:
    """Run the whole job on two folders of delivered ';' files; returns the report rows as written."""
    events = read_delimited_files(spark, event_folder, EVENT_FIELDS)
    clients = read_delimited_files(spark, client_folder, CLIENT_FIELDS)
    return read_report(spark, run_report(ingest.ingest_events(events), ingest.ingest_clients(clients), output, name).path)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the segment report as one analysis file in a fresh run folder and read it back."""
    return segmentation_report(spark, data_dir)


def sampled_segment_fit(spark: SparkSession, data_dir: str, fraction: float = 0.1, k: int = K, iterations: int = 10) -> DataFrame:
    """Fit centres on a hash sample of the profiles, then assign every profile.

    The sample keeps a profile when a hash of its (client, antenna) key falls
    under ``fraction``: the same profiles whatever the partitioning. A
    sample with fewer than k distinct profiles is an error: ask for a larger one.
    Output: client_id, antenna_id, prediction, distance, in_sample.
    """
    events = inputs.accepted_events(spark, data_dir)
    profiles = stash(build_profiles(events), "profiles")
    bucket = F.pmod(F.xxhash64("client_id", "antenna_id", F.lit("sample")), F.lit(1_000_000))
    chosen = bucket < int(fraction * 1_000_000)
    sample_patterns = stash(profile_patterns(profiles.where(chosen)), "sample-patterns")
    if sample_patterns.limit(k).count() < k:
        raise NotEnoughProfiles(f"a sample of {fraction:g} of the profiles holds fewer than k={k} distinct ones")
    centres = lloyd(sample_patterns, [start_centres(sample_patterns, k)], iterations)[0]
    scored = assign(profiles, centres)
    return scored.select("client_id", "antenna_id", "prediction", "distance", chosen.alias("in_sample"))

