"""Stays: where each client stayed, from when to when, and where it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAUSE_MINUTES = 60


def with_origins(stays: DataFrame) -> DataFrame:
    """Add ``from_antenna``, the antenna of the client's stay before."""
    before = Window.partitionBy("client_id").orderBy("arrival", "antenna_id")
    return stays.withColumn("from_antenna", F.lag("antenna_id").over(before))


def client_stays(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Runs of a client's events on one antenna with pauses of at most ``pause_minutes``.

    ``events`` holds client_id, antenna_id, ts and, where rows stand for several
    equal events, ``events``. Output: client_id, antenna_id, ``arrival`` and
    ``departure`` (first and last event) and ``events``.

    Runs are first found within each hour of a client, so a client with a large
    share of all events is spread over many tasks; only runs are then lined up
    for each client and joined where they go on.
    """
    number = F.col("events") if "events" in events.columns else F.lit(1).cast("long")
    timed = events.select("client_id", "antenna_id", "ts", number.alias("events"), F.date_trunc("hour", "ts").alias("hour"))
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))

    def runs(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first, "antenna_id")
        goes_on = (F.lag("antenna_id").over(order) == F.col("antenna_id")) & (F.col(first) <= F.lag(last).over(order) + pause)
        starts = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1))
        return (
            starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "run", "antenna_id")
            .agg(F.min(first).alias("arrival"), F.max(last).alias("departure"), F.sum("events").alias("events"))
        )

    within = runs(timed, ["client_id", "hour"], "ts", "ts")
    return runs(within.drop("run", "hour"), ["client_id"], "arrival", "departure").drop("run")
