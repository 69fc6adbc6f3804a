"""Structured Streaming over arriving event files.

Every job reads event files as a stream with the fixed text schema, validates
them exactly as the batch ingest does, and keeps its progress and state in a
checkpoint folder, so a stopped job restarts where it left off without losing
or repeating input.

Sinks are exactly-once:

* validated events and rejects go to file sinks (Spark's sink log makes each
  micro-batch's files visible once);
* profile and score tables are updated with ``foreachBatch`` into a log of
  per-batch updates. Each attempt writes to its own folder; a profile is the
  union of its logged slot masks and a score is the entry of the newest batch,
  so a batch written twice after a failure changes nothing;
* hourly antenna load is a chained windowed aggregation in append mode: an
  hour is emitted once, when the watermark has passed it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from activity_segments.functions.dates import file_date, hour_of_week
from activity_segments.functions.slots import WORDS, mask_slots, merge_mask_aggs, slot_mask_aggs
from activity_segments.operators import ingest
from activity_segments.operators.kmeans import Centres, assign
from activity_segments.operators.profiles import PAIR
from activity_segments.sinks.quarantine import REJECTED
from activity_segments.sources.tables import EVENT_FIELDS, path_exists

CLIENT_GROUPS = 16
"""Groups that share the clients of a crowded antenna in one hour."""

RAW_EVENT_SCHEMA = "client_id string, date string, antenna_id string, file_name string"


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*", fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Stream the event files under ``folder`` whose names match ``file_glob`` (raw text columns and file_name)."""
    reader = spark.readStream.format(fmt).schema(RAW_EVENT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def validate_stream(raw: DataFrame, accepted_dir: str, rejects_dir: str, checkpoint_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Start sinking accepted events and quarantined rows from a raw event stream.

    ``once`` processes what is available and stops (for scheduled runs);
    otherwise the queries keep running.
    """
    classified = ingest.classify_events(raw)
    accepted = classified.where(F.col("reason").isNull()).select(*ingest.EVENT_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select(
        *(F.col(f"raw_{f}").alias(f) for f in EVENT_FIELDS), "file_name", "reason"
    )
    queries = []
    for name, df, path in (("accepted", accepted, accepted_dir), (REJECTED, rejected, rejects_dir)):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/{name}")
        writer = writer.trigger(availableNow=True) if once else writer
        queries.append(writer.start(path))
    return queries


def run_rejects(raw: DataFrame, rejects_dir: str, checkpoint_dir: str) -> None:
    """Quarantine the rejected rows of the available input."""
    writer = ingest.event_rejects(raw).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    _run(writer.trigger(availableNow=True).start(rejects_dir))


def run_validation(raw: DataFrame, accepted_dir: str, rejects_dir: str, checkpoint_dir: str) -> None:
    for q in validate_stream(raw, accepted_dir, rejects_dir, checkpoint_dir, once=True):
        _run(q)


def _accepted(raw: DataFrame) -> DataFrame:
    return ingest.ingest_events(raw)


def _log_batch(table: str):
    """A foreachBatch writer appending each micro-batch to its own attempt folder under ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            f"{table}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        )

    return write


def profile_updates(raw: DataFrame) -> DataFrame:
    """Running slot masks per (client, antenna) of the validated stream (stateful)."""
    slotted = _accepted(raw).select(*PAIR, hour_of_week("ts").alias("slot"))
    return slotted.groupBy(*PAIR).agg(*slot_mask_aggs("slot"))


def run_profile_updates(raw: DataFrame, table: str, checkpoint_dir: str) -> None:
    """Process the available input, logging updated profiles into ``table``."""
    query = (
        profile_updates(raw).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_log_batch(table))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_profiles(spark: SparkSession, table: str) -> DataFrame:
    """Current profiles: the union of every logged mask of a pair (idempotent under repeats)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], "client_id string, antenna_id string, slots array<int>")
    logged = spark.read.parquet(f"{table}/*")
    return logged.groupBy(*PAIR).agg(*merge_mask_aggs()).select(*PAIR, mask_slots().alias("slots"))


def run_segment_scoring(raw: DataFrame, centres: Centres, table: str, checkpoint_dir: str) -> None:
    """Keep each pair's profile and nearest saved centre current, logging every update."""

    def score(batch: DataFrame, batch_id: int) -> None:
        profiles = batch.select(*PAIR, *WORDS, mask_slots().alias("slots"), F.size(mask_slots()).alias("active"))
        scored = assign(profiles, centres).select(*PAIR, *WORDS, "prediction")
        _log_batch(table)(scored, batch_id)

    query = (
        profile_updates(raw).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(score)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """Latest profile and segment of every pair (the entry of its newest batch)."""
    logged = spark.read.parquet(f"{table}/*")
    newest = Window.partitionBy(*PAIR).orderBy(F.col("batch_id").desc())
    latest = logged.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
    return latest.select(*PAIR, mask_slots().alias("slots"), F.col("prediction").cast("int").alias("prediction"))


def on_time_events(events: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Accepted events whose day is at most ``lateness_days`` before the date of their file."""
    return events.where(F.to_date("ts") >= F.date_sub(file_date("file_name"), lateness_days))


def ahead_of_file(lateness_days: int = 1) -> F.Column:
    """Whether an event is dated more than ``lateness_days`` after its file."""
    return F.to_date("ts") > F.date_add(file_date("file_name"), lateness_days)


def hourly_load(events: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Batch form of :func:`hourly_antenna_load` over accepted events, for closing a finished stream."""
    on_time = on_time_events(events, lateness_days).withColumn("window_start", F.date_trunc("hour", "ts"))
    return on_time.groupBy("antenna_id", "window_start").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("client_id").alias("clients")
    )


def hourly_antenna_load(raw: DataFrame, lateness_days: int = 1, delay: str = "2 days") -> DataFrame:
    """Events and distinct clients per (antenna, hour), emitted once per hour when final.

    Events whose day is more than ``lateness_days`` before their file's date are
    dropped. Distinct clients need two aggregations: per (antenna, hour, group
    of clients), then per (antenna, hour); both are windowed on event time and
    chained in append mode, so state for an hour is dropped once it is emitted.
    State holds the clients of a group as a set of integers, four bytes each,
    and not one entry per client, which would take a hundred times that.
    ``delay`` must exceed the accepted lateness so that no kept event falls
    behind the watermark. Events dated ahead of their file would move the
    watermark past events still to come; they are left to :func:`closing_hours`.
    """
    on_time = on_time_events(_accepted(raw), lateness_days).where(~ahead_of_file(lateness_days))
    timed = on_time.select(
        "antenna_id",
        "client_id",
        F.date_trunc("hour", "ts").alias("window_start"),
        event_instant("ts").alias("event_time"),
    )
    # An accepted client id is seven digits and a capital letter, so it fits an integer.
    number = F.substring("client_id", 1, 7).cast("int") * 26 + F.ascii(F.substring("client_id", 8, 1)) - ord("A")
    per_group = (
        timed.withColumn("client", number).withWatermark("event_time", delay)
        .groupBy("antenna_id", F.window("event_time", "1 hour").alias("w"), "window_start", (F.col("client") % CLIENT_GROUPS).alias("group"))
        .agg(F.count(F.lit(1)).alias("events"), F.collect_set("client").alias("clients"))
    )
    per_hour = per_group.groupBy(
        "antenna_id", F.window(F.window_time("w"), "1 hour").alias("hour"), "window_start"
    ).agg(F.sum("events").alias("events"), F.sum(F.size("clients")).alias("clients"))
    return per_hour.select("antenna_id", "window_start", "events", "clients")


def closing_hours(events: DataFrame, emitted: DataFrame, lateness_days: int = 1) -> tuple[DataFrame, DataFrame]:
    """The emitted hours that stand at the end of the input, and all others, counted from the validated events.

    The others are hours that were still open and those with events dated ahead of their file.
    """
    hour = ["antenna_id", "window_start"]
    ahead = on_time_events(events, lateness_days).where(ahead_of_file(lateness_days))
    standing = emitted.join(ahead.select("antenna_id", F.date_trunc("hour", "ts").alias("window_start")).distinct(), hour, "left_anti")
    return standing, hourly_load(events, lateness_days).join(standing.select(*hour), hour, "left_anti")


def event_instant(ts: str) -> F.Column:
    """The wall-clock time ``ts`` read as UTC, as a TIMESTAMP for watermarks (whole seconds).

    Watermarks need an instant; reading the wall clock as UTC keeps every
    hour exactly one hour long whatever the session time zone, so hourly
    windows on it match the wall-clock hours of ``ts``.
    """
    c = F.col(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC")
    )


def run_hourly_antenna_load(raw: DataFrame, sink: str, checkpoint_dir: str) -> StreamingQuery:
    query = (
        hourly_antenna_load(raw).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(query)
    return query
