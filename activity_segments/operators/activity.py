"""Network activity reports over accepted events.

All of these are grouped aggregations. Hot keys (a network probe producing a
tenth of all events, a business-district antenna carrying another tenth) are
handled by map-side partial aggregation: counts and distinct-value sets are
combined inside each partition before the shuffle, and distinct counts are
planned by Spark as a shuffle on (group, value) followed by a small one on the
group. Global totals are scalar subqueries, never a trip through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activity_segments import SLOTS
from activity_segments.functions.dates import day_hour_label, file_date, hour_of_week
from activity_segments.functions.slots import mask_active, slot_mask_aggs


def _count() -> F.Column:
    return F.count(F.lit(1))


def slot_grid(spark) -> DataFrame:
    """The 168 hour-of-week slots as a one-column frame."""
    return spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"))


def _zero_filled_by_slot(per_slot: DataFrame, value_cols: list[str]) -> DataFrame:
    """Right-join onto the fixed 168-slot grid, filling empty slots with zeros."""
    grid = slot_grid(per_slot.sparkSession)
    joined = grid.join(per_slot, "slot", "left")
    return joined.select("slot", *(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in value_cols))


def event_day_hour(events: DataFrame) -> DataFrame:
    """Events per weekday-and-hour label '#day;hour'."""
    return events.groupBy(day_hour_label("ts").alias("label")).agg(_count().alias("events"))


def slot_event_histogram(events: DataFrame) -> DataFrame:
    """Per slot (all 168): events, distinct clients and distinct (client, antenna) pairs.

    Counted in three combining steps, (slot, client, antenna) then (slot, client)
    then slot, so the distinct counts never hold a set of values in one group.
    """
    slotted = events.select("client_id", "antenna_id", hour_of_week("ts").alias("slot"))
    per_pair = slotted.groupBy("slot", "client_id", "antenna_id").agg(_count().alias("events"))
    per_client = per_pair.groupBy("slot", "client_id").agg(
        F.sum("events").alias("events"), _count().alias("pairs")
    )
    per_slot = per_client.groupBy("slot").agg(
        F.sum("events").alias("events"), _count().alias("clients"), F.sum("pairs").alias("pairs")
    )
    return _zero_filled_by_slot(per_slot, ["events", "clients", "pairs"])


def antenna_slot_load(events: DataFrame) -> DataFrame:
    """Per (antenna, slot) with events: events and distinct clients."""
    slotted = events.select("client_id", "antenna_id", hour_of_week("ts").alias("slot"))
    return slotted.groupBy("antenna_id", "slot").agg(
        _count().alias("events"), F.count_distinct("client_id").alias("clients")
    )


def antenna_peak_hours(load: DataFrame, percent: int = 1) -> DataFrame:
    """Slots that carry more than ``percent`` of their antenna's weekly events, with their share.

    ``load`` is the result of :func:`antenna_slot_load`: at most 168 rows an antenna.
    """
    total = F.sum("events").over(Window.partitionBy("antenna_id"))
    loads = load.select("antenna_id", "slot", "events", total.alias("load"))
    peaks = loads.where(F.col("events") * 100 > F.col("load") * percent)
    return peaks.select("antenna_id", "slot", "events", (F.col("events") / F.col("load")).alias("share"))


def antenna_movements(events: DataFrame) -> DataFrame:
    """How often clients move from one antenna to another: moves and distinct clients per ordered pair.

    A move is two successive events of a client (by time, then antenna) on
    different antennas. Events are put in order within each hour of a client,
    so a client with a large share of all events is spread over many tasks.
    Only the first and last event of every hour are then lined up per client to
    find the moves between hours.
    """
    hour = Window.partitionBy("client_id", "day", "hour").orderBy("ts", "antenna_id")
    steps = events.select(
        "client_id", "antenna_id", "ts", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")
    ).withColumns({"before": F.lag("antenna_id").over(hour), "after": F.lead("antenna_id").over(hour)})
    opens, closes = F.col("before").isNull(), F.col("after").isNull()
    # Of equal events the one that opens the hour comes first.
    ends = Window.partitionBy("client_id").orderBy("ts", "antenna_id", F.when(opens, 0).otherwise(1))
    between = steps.where(opens | closes).withColumn("last", F.lag("antenna_id").over(ends)).where(opens)
    moves = steps.select("client_id", F.col("before").alias("from_antenna"), F.col("antenna_id").alias("to_antenna")).unionByName(
        between.select("client_id", F.col("last").alias("from_antenna"), F.col("antenna_id").alias("to_antenna"))
    )
    per_client = moves.where("from_antenna <> to_antenna").groupBy("from_antenna", "to_antenna", "client_id").agg(_count().alias("moves"))
    return per_client.groupBy("from_antenna", "to_antenna").agg(F.sum("moves").alias("moves"), _count().alias("clients"))


def client_antenna_reach(events: DataFrame) -> DataFrame:
    """Per client: distinct antennas, events, distinct active slots over all antennas, distinct days."""
    slotted = events.select("client_id", "antenna_id", hour_of_week("ts").alias("slot"), F.to_date("ts").alias("day"))
    per_client = slotted.groupBy("client_id").agg(
        F.count_distinct("antenna_id").alias("antennas"),
        _count().alias("events"),
        *slot_mask_aggs("slot"),
        F.count_distinct("day").alias("days"),
    )
    return per_client.select("client_id", "antennas", "events", mask_active().cast("long").alias("slots"), "days")


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n merged in one task, so
    only n rows per partition move; the rank window then runs over n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_clients_by_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with most accepted events (ties by id), with their share of all events."""
    per_client = events.groupBy("client_id").agg(_count().alias("events"))
    total = per_client.select(F.sum("events")).scalar()
    top = _ranked(per_client, [F.col("events").desc(), F.col("client_id").asc()], n)
    return top.select("rank", "client_id", "events", (F.col("events") / total).alias("share"))


def top_antennas_by_clients(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` antennas serving most distinct clients (then most events, then id)."""
    per_antenna = events.groupBy("antenna_id").agg(
        F.count_distinct("client_id").alias("clients"), _count().alias("events")
    )
    order = [F.col("clients").desc(), F.col("events").desc(), F.col("antenna_id").asc()]
    return _ranked(per_antenna, order, n).select("rank", "antenna_id", "clients", "events")


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per (day of ts, antenna): events, distinct clients and events delivered in a later day's file."""
    dated = events.select(
        "client_id", "antenna_id", F.to_date("ts").alias("day"), file_date("file_name").alias("delivered")
    )
    return dated.groupBy("day", "antenna_id").agg(
        _count().alias("events"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(F.col("delivered") > F.col("day")).alias("late"),
    )


def late_events(events: DataFrame) -> DataFrame:
    """Accepted events delivered in a file dated after the event's own day, with days_late."""
    dated = events.select(
        "client_id", "antenna_id", "ts", "file_name",
        F.datediff(file_date("file_name"), F.to_date("ts")).alias("days_late"),
    )
    return dated.where(F.col("days_late") >= 1)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per (client_id, antenna_id, ts): the first file that carried it and the copies collapsed."""
    return events.groupBy("client_id", "antenna_id", "ts").agg(
        F.min("file_name").alias("file_name"), _count().alias("copies")
    )


def validation_summary(classified: DataFrame) -> DataFrame:
    """Per delivered file: lines read, accepted, repaired, rejected and exact repeats.

    ``classified`` is the output of ``classify_events``. Identical raw lines
    get identical outcomes, so rows are first combined per (file, raw line)
    and then per file; grouping treats null fields as equal.
    """
    keys = ["file_name", "raw_client_id", "raw_date", "raw_antenna_id"]
    ok = F.col("reason").isNull()
    per_line = classified.groupBy(*keys).agg(
        _count().alias("n"),
        F.count_if(ok).alias("accepted"),
        F.count_if(ok & (F.col("raw_date") != F.col("date"))).alias("repaired"),
    )
    per_file = per_line.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.sum("accepted").alias("accepted"),
        F.sum("repaired").alias("repaired"),
        _count().alias("distinct_lines"),
    )
    return per_file.select(
        "file_name",
        "lines",
        "accepted",
        "repaired",
        (F.col("lines") - F.col("accepted")).alias("rejected"),
        (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
    )


def approx_distinct_clients_per_antenna(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per antenna: HyperLogLog++ estimate of distinct clients (relative std. error ``rsd``) and exact events."""
    return events.groupBy("antenna_id").agg(
        F.approx_count_distinct("client_id", rsd).alias("clients"), _count().alias("events")
    )


def approx_distinct_clients_per_slot(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per slot (all 168): HyperLogLog++ estimate of distinct clients, 0 for an empty slot."""
    slotted = events.select("client_id", hour_of_week("ts").alias("slot"))
    per_slot = slotted.groupBy("slot").agg(F.approx_count_distinct("client_id", rsd).alias("clients"))
    return _zero_filled_by_slot(per_slot, ["clients"])


def approx_pair_event_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of per-pair events and active slots (rank error about 1/``accuracy``)."""
    slotted = events.select("client_id", "antenna_id", hour_of_week("ts").alias("slot"))
    per_pair = slotted.groupBy("client_id", "antenna_id").agg(_count().alias("events"), *slot_mask_aggs("slot"))
    per_pair = per_pair.select("events", mask_active().cast("long").alias("active"))
    qs = F.array(*(F.lit(q) for q in quantiles))
    summary = per_pair.agg(
        F.percentile_approx("events", qs, accuracy).alias("events_q"),
        F.percentile_approx("active", qs, accuracy).alias("active_q"),
        _count().alias("pairs"),
    )
    rows = summary.select(F.explode(F.arrays_zip(qs.alias("q"), "events_q", "active_q")).alias("r"), "pairs")
    return rows.select(
        F.col("r.q").alias("q"),
        F.col("r.events_q").cast("long").alias("events_q"),
        F.col("r.active_q").cast("long").alias("active_q"),
        "pairs",
    )


NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
"""Hours counted as night when estimating where a client lives."""


def client_home_antenna(events: DataFrame) -> DataFrame:
    """Each client's likely home antenna: the one with most distinct night hour-of-week slots.

    Night is 22h to 05h on any weekday. Ties go to more night events, then to
    the lower antenna id. Only clients with a night event appear. Events are
    reduced to (client, antenna) before the per-client ranking, so a client
    contributes at most one row per antenna to it.
    """
    columns = {"slots": "night_slots", "events": "night_events"}
    return most_regular_antenna(events.where(F.hour("ts").isin(*NIGHT_HOURS))).withColumnsRenamed(columns)


def most_regular_antenna(events: DataFrame) -> DataFrame:
    """Each client's antenna with most distinct hour-of-week slots; ties go to more events, then to the lower id."""
    per_pair = events.select("client_id", "antenna_id", hour_of_week("ts").alias("slot")).groupBy("client_id", "antenna_id").agg(
        F.count_distinct("slot").alias("slots"), _count().alias("events")
    )
    order = Window.partitionBy("client_id").orderBy(F.col("slots").desc(), F.col("events").desc(), F.col("antenna_id").asc())
    ranked = per_pair.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return ranked.select("client_id", "antenna_id", "slots", "events")


def heavy_hitter_clients(events: DataFrame, threshold: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Clients whose share of all accepted events is about ``threshold`` or more.

    One pass with a frequent-items sketch: each task keeps counters for at most
    ``tracked`` clients, and only sketches are merged, never counts of all clients.
    An estimate is at most 3.5 / ``tracked`` of all events too high, 0.035% by
    default. The default threshold sits between the 0.5% a heavy hitter may not
    fall below and the 1% it must reach, further from both than that error.
    """
    most = math.ceil(1 / threshold) + 1
    summary = events.agg(F.expr(f"approx_top_k(client_id, {most}, {tracked})").alias("top"), _count().alias("total"))
    rows = summary.select(F.explode("top").alias("client"), "total")
    shares = rows.select(
        F.col("client.item").alias("client_id"), F.col("client.count").alias("events"), (F.col("client.count") / F.col("total")).alias("share")
    )
    return shares.where(F.col("share") >= threshold)
