"""Stays and silences of clients from a stream of validated events.

Both accept events whose day is at most one day from the date of their file, so
once the files of a date have arrived, everything before the day ahead of it is
complete, whatever the order of the lines.

* **Stays.** Every micro-batch adds its events to those still open and finds the
  stays in both, with the same operator as the batch form. Stays that no later
  event can change are written to a log; the events after them stay open. Each
  attempt writes to a folder of its own and is recorded in a ledger last, so a batch
  that runs again after a failure counts once.
* **Silences.** Every micro-batch adds its events to the clients' spans of time without
  a silence. An alert is logged when a silence is certain, and another row when its end
  is. Attempts and ledger are as for stays.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activity_segments.functions.dates import file_date
from activity_segments.operators import ingest
from activity_segments.operators.stays import PAUSE_MINUTES, client_stays, with_origins
from activity_segments.sources.tables import path_exists

EVENTS = "client_id string, antenna_id string, ts timestamp_ntz, events bigint"
STAYS = "client_id string, antenna_id string, arrival timestamp_ntz, departure timestamp_ntz, events bigint"
LEDGER = "batch long, attempt string, latest date"
SILENCE_HOURS = 48


def near_file_date(events: DataFrame, days: int = 1) -> DataFrame:
    """Events whose day is at most ``days`` before or after the date in their file's name."""
    return events.where(F.abs(F.date_diff(F.to_date("ts"), file_date("file_name"))) <= days)


def _attempts(spark: SparkSession, table: str, before: int | None = None) -> list[tuple[int, str, dt.date]]:
    """The recorded attempt of every finished batch (the first, where a batch was recorded twice), oldest first."""
    if not path_exists(spark, f"{table}/ledger"):
        return []
    rows = spark.read.schema(LEDGER).option("recursiveFileLookup", True).parquet(f"{table}/ledger")
    rows = rows if before is None else rows.where(F.col("batch") < before)
    return [(r["batch"], r["found"][0], r["found"][1]) for r in rows.groupBy("batch").agg(F.min(F.struct("attempt", "latest")).alias("found")).orderBy("batch").collect()]


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_stays(events: DataFrame, batch: int, table: str, pause_minutes: int = PAUSE_MINUTES) -> None:
    """Add the validated events of a micro-batch to the stays kept in the folder ``table``."""
    spark = events.sparkSession
    done = _attempts(spark, table, before=batch)
    attempt = uuid.uuid4().hex
    folder = f"{table}/batches/{batch}-{attempt}"
    new = near_file_date(events)
    new.groupBy(file_date("file_name").alias("date"), "client_id", "antenna_id", "ts").agg(F.count(F.lit(1)).alias("events")).write.parquet(f"{folder}/new")
    new = spark.read.parquet(f"{folder}/new")
    latest = max([d for d in (new.agg(F.max("date")).first()[0], done[-1][2] if done else None) if d], default=None)
    if latest is None:
        return
    opened = _read(spark, [f"{table}/batches/{b}-{a}/open" for b, a, _ in done[-1:]], EVENTS)
    events = opened.unionByName(new.select(*opened.columns))
    complete = F.lit(latest - dt.timedelta(days=1)).cast("timestamp_ntz")
    final = client_stays(events, pause_minutes).where(F.col("departure") + F.make_dt_interval(mins=F.lit(pause_minutes)) < complete)
    final.write.parquet(f"{folder}/final")
    last = spark.read.schema(STAYS).parquet(f"{folder}/final").groupBy("client_id").agg(F.max(F.struct("departure", "antenna_id")).alias("last"))
    later = F.col("last").isNull() | (F.struct(F.col("ts").alias("departure"), "antenna_id") > F.col("last"))
    events.join(last, "client_id", "left").where(later).select(*opened.columns).write.parquet(f"{folder}/open")
    spark.createDataFrame([(batch, attempt, latest)], LEDGER).coalesce(1).write.parquet(f"{table}/ledger/{batch}-{attempt}")


def read_stays(spark: SparkSession, table: str, pause_minutes: int = PAUSE_MINUTES, with_open: bool = True) -> DataFrame:
    """All final stays and, at the end of the input, those still open, each with the antenna the client came from."""
    done = _attempts(spark, table)
    stays = _read(spark, [f"{table}/batches/{b}-{a}/final" for b, a, _ in done], STAYS)
    if with_open:
        opened = _read(spark, [f"{table}/batches/{b}-{a}/open" for b, a, _ in done[-1:]], EVENTS)
        stays = stays.unionByName(client_stays(opened, pause_minutes))
    return with_origins(stays)


def run_stays(raw: DataFrame, table: str, checkpoint_dir: str) -> None:
    """Turn the available part of a raw event stream into stays."""
    query = (
        ingest.ingest_events(raw).writeStream.foreachBatch(lambda events, batch: add_stays(events, batch, table))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


ALERT = "client_id string, last_seen timestamp_ntz, returned_at timestamp_ntz"
SPANS = "client_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, raised boolean"
FOUND = f"{SPANS}, returned_at timestamp_ntz, silent boolean"
CLOSINGS = 1 << 20
"""Ledger numbers between two micro-batches, for closings of the input."""


def merged_spans(spans: DataFrame, silence: Column) -> DataFrame:
    """Join a client's spans of time that lie at most ``silence`` apart; ``raised`` stays with the end that it belongs to."""
    order = Window.partitionBy("client_id").orderBy("first_seen", "last_seen")
    before = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("starts", F.when(F.col("first_seen") <= before + silence, 0).otherwise(1))
    numbered = starts.withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("client_id", "span").agg(F.min("first_seen").alias("first_seen"), F.max(F.struct("last_seen", "raised")).alias("end"))
    return joined.select("client_id", "first_seen", "end.*")


def _open_spans(spark: SparkSession, folder: str, done: list[tuple[int, str, dt.date]]) -> DataFrame:
    """The spans after which a silence may still begin or end."""
    found = _read(spark, [f"{folder}/batches/{b}-{a}/spans" for b, a, _ in done[-1:]], FOUND)
    going_on = found.where(~F.col("silent") | F.col("returned_at").isNull())
    return going_on.select("client_id", "first_seen", "last_seen", (F.col("raised") | F.col("silent")).alias("raised"))


def _raise_alerts(spans: DataFrame, folder: str, step: int, attempt: str, latest: dt.date, complete: dt.datetime, hours: int) -> None:
    """Log the silences that are certain, and the returns from them, once no event before ``complete`` can come; then record the step."""
    spark, silence = spans.sparkSession, F.make_dt_interval(hours=F.lit(hours))
    limit = F.lit(complete).cast("timestamp_ntz")
    back = F.lead("first_seen").over(Window.partitionBy("client_id").orderBy("first_seen"))
    found = merged_spans(spans, silence).withColumn("returned_at", back)
    found = found.withColumns({"returned_at": F.when(F.col("returned_at") < limit, F.col("returned_at")), "silent": F.col("last_seen") + silence < limit})
    found.write.parquet(f"{folder}/batches/{step}-{attempt}/spans")
    found = spark.read.schema(FOUND).parquet(f"{folder}/batches/{step}-{attempt}/spans")
    alerts = found.where(F.col("silent") & (~F.col("raised") | F.col("returned_at").isNotNull()))
    alerts.select("client_id", "last_seen", "returned_at").write.parquet(f"{folder}/alerts/step={step}/attempt={attempt}")
    spark.createDataFrame([(step, attempt, latest)], LEDGER).coalesce(1).write.parquet(f"{folder}/ledger/{step}-{attempt}")


def add_silences(events: DataFrame, batch: int, folder: str, hours: int = SILENCE_HOURS) -> None:
    """Add the validated events of a micro-batch to the clients' spans without a silence, and raise the alerts that are certain."""
    spark, step, attempt = events.sparkSession, batch * CLOSINGS, uuid.uuid4().hex
    done = _attempts(spark, folder, before=step)
    # Events of one day, or of one hour for short silences, have no silence between them.
    part = F.date_trunc("day" if hours >= 24 else "hour", "ts")
    seen = near_file_date(events).groupBy("client_id", part.alias("part")).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.max(file_date("file_name")).alias("date")
    )
    seen.write.parquet(f"{folder}/batches/{step}-{attempt}/new")
    new = spark.read.parquet(f"{folder}/batches/{step}-{attempt}/new")
    latest = max([d for d in (new.agg(F.max("date")).first()[0], done[-1][2] if done else None) if d], default=None)
    if latest is None:
        return
    spans = _open_spans(spark, folder, done).unionByName(new.select("client_id", "first_seen", "last_seen", F.lit(False).alias("raised")))
    complete = dt.datetime.combine(latest, dt.time()) - dt.timedelta(days=1)
    _raise_alerts(spans, folder, step, attempt, latest, complete, hours)


def run_silence_alerts(raw: DataFrame, folder: str, checkpoint_dir: str, hours: int = SILENCE_HOURS) -> None:
    """Add the alerts of the available part of a raw event stream to the log in ``folder``."""
    query = (
        ingest.ingest_events(raw).writeStream.foreachBatch(lambda events, batch: add_silences(events, batch, folder, hours))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def close_silences(raw: DataFrame, folder: str, checkpoint_dir: str, end: dt.datetime, hours: int = SILENCE_HOURS) -> None:
    """Raise the alerts that are due once the input has ended at ``end``."""
    run_silence_alerts(raw, folder, checkpoint_dir, hours)
    spark = raw.sparkSession
    done = _attempts(spark, folder)
    if done:
        # Events may lie up to a day beyond the end.
        complete = end + max(dt.timedelta(days=2), dt.timedelta(hours=hours))
        _raise_alerts(_open_spans(spark, folder, done), folder, done[-1][0] + 1, uuid.uuid4().hex, done[-1][2], complete, hours)


def read_silences(spark: SparkSession, folder: str, end: dt.datetime | None = None, hours: int = SILENCE_HOURS) -> DataFrame:
    """One row per silence: client_id, last_seen, alert_at and returned_at, null while the client is silent.

    With the ``end`` of the input, silences that had not lasted ``hours`` by then are left out.
    """
    log = _read(spark, [f"{folder}/alerts/step={b}/attempt={a}" for b, a, _ in _attempts(spark, folder)], ALERT)
    alerts = log.groupBy("client_id", "last_seen").agg(F.max("returned_at").alias("returned_at"))
    alerts = alerts.select("client_id", "last_seen", (F.col("last_seen") + F.make_dt_interval(hours=F.lit(hours))).alias("alert_at"), "returned_at")
    return alerts if end is None else alerts.where(F.col("returned_at").isNotNull() | (F.col("alert_at") < F.lit(end).cast("timestamp_ntz")))
