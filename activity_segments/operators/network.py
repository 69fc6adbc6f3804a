"""The antenna network: importance of antennas, their reach over any period, and sudden shifts of load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activity_segments.storage import stash

DAMPING = 0.85
RANKS = "antenna_id string, importance double"
SKETCH_SIZE = 13
"""Distinct counts from sketches of 2^13 bytes have a standard error of 1.2%."""
HOURS = 168
SLACK = 0.5
ALARM = 12.0


def antenna_importance(moves: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5, most_steps: int = 400) -> DataFrame:
    """Importance of every antenna in ``moves(from_antenna, to_antenna, moves)``; the values sum to 1.

    A share ``damping`` of an antenna's importance goes to the antennas that
    clients move to from it, in proportion to the moves; antennas that nobody leaves
    share theirs with all, as all do with the rest. Steps repeat until no value can
    be further than ``tolerance`` (relative) from the solution. The driver keeps one
    number for each antenna, of which there are a hundred at most, as an id has two digits.
    """
    leaving = F.sum("moves").over(Window.partitionBy("from_antenna"))
    links = stash(moves.where("moves > 0").select("from_antenna", "to_antenna", (F.col("moves") / leaving).alias("part")), "antenna-links")
    nodes = links.select(F.explode(F.array("from_antenna", "to_antenna")).alias("antenna_id")).distinct().orderBy("antenna_id")
    names = [r["antenna_id"] for r in nodes.collect()]
    size = len(names)
    ranks = dict.fromkeys(names, 1 / max(size, 1))
    for _ in range(most_steps if size else 0):
        current = links.sparkSession.createDataFrame(list(ranks.items()), RANKS)
        received = links.join(F.broadcast(current), F.col("from_antenna") == F.col("antenna_id")).groupBy("to_antenna").agg(
            F.sum(F.col("part") * F.col("importance")).alias("received")
        )
        passed = {r["to_antenna"]: r["received"] for r in received.collect()}
        # What antennas with links don't pass on is held by those without.
        rest = (1 - damping + damping * (1 - sum(passed.values()))) / size
        old, ranks = ranks, {name: rest + damping * passed.get(name, 0.0) for name in names}
        change = sum(abs(ranks[name] - old[name]) for name in names)
        # Each step leaves at most ``damping`` of the distance to the solution, and no value is below (1 - damping) / size.
        if change * damping / (1 - damping) <= tolerance * (1 - damping) / size:
            break
    return links.sparkSession.createDataFrame(list(ranks.items()), RANKS)


def daily_reach(events: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary for each antenna and day from which distinct clients can be estimated: antenna_id, day, ``sketch``."""
    return events.groupBy("antenna_id", F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("client_id", size).alias("sketch"))


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct clients of each antenna from any day to any later one, estimated from :func:`daily_reach` alone.

    Several summaries of one antenna and day, as late events bring, count as
    one. For each first day the summaries are merged day by day, so each period takes one merge.
    """
    merged = summaries.groupBy("antenna_id", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    merged = stash(merged, "daily-reach")
    days = merged.agg(F.array_sort(F.collect_set("day"))).scalar()
    grid = merged.select("antenna_id").distinct().withColumn("day", F.explode(days))
    daily = grid.join(merged, ["antenna_id", "day"], "left")
    starts = daily.withColumn("first_day", F.explode(days)).where("first_day <= day")
    so_far = Window.partitionBy("antenna_id", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    periods = starts.select(
        "antenna_id", "first_day", F.col("day").alias("last_day"),
        F.count("sketch").over(so_far).alias("active"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("clients"),
    )
    return periods.where("active > 0").drop("active")


def antenna_load_shifts(events: DataFrame, start: dt.date, alarm: float = ALARM, slack: float = SLACK) -> DataFrame:
    """Antennas whose load fell or rose in the week from ``start`` against the week before, and since when.

    Deviations from the same hour a week earlier, in units of their usual
    spread, are added up hour by hour, less ``slack`` each; a sum never falls below 0.
    An antenna is reported for a direction when its sum exceeds ``alarm``:
    ``detected`` is the hour in which it first does, ``since`` the one in which that sum began to grow.
    """
    origin = F.lit(start).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(7))
    hour = F.floor(F.timestamp_diff("MINUTE", origin, F.date_trunc("hour", "ts")) / 60).cast("int")
    counts = events.select("antenna_id", hour.alias("hour")).where(F.col("hour").between(0, 2 * HOURS - 1)).groupBy("antenna_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    loads = counts.groupBy("antenna_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("loads"))
    at = lambda i: F.coalesce(F.try_element_at("loads", i), F.lit(0)).cast("double")
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    total = F.aggregate(hours, F.lit(0.0), lambda s, i: s + at(i))
    usual = loads.withColumn("spread", F.sqrt(2 * total / HOURS)).where("spread > 0")

    def shift(sign: int):
        start_state = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("run"), F.lit(-1).alias("since"), F.lit(-1).alias("detected"))

        def step(state, i):
            change = sign * (at(i + HOURS) - at(i)) / F.col("spread") - slack
            value = F.greatest(F.lit(0.0), state["sum"] + change)
            run = F.when(value <= 0, -1).when(state["sum"] > 0, state["run"]).otherwise(i)
            first = (state["detected"] < 0) & (value > alarm)
            return F.struct(
                value.alias("sum"), run.alias("run"), F.when(first, run).otherwise(state["since"]).alias("since"), F.when(first, i).otherwise(state["detected"]).alias("detected")
            )

        return F.aggregate(hours, start_state, step)

    found = usual.select("antenna_id", F.explode(F.array(*(
        F.struct(F.lit(name).alias("direction"), shift(sign).alias("shift")) for name, sign in (("fall", -1), ("rise", 1))
    ))).alias("f")).where("f.shift.detected >= 0")
    time = lambda i: F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=i)
    return found.select("antenna_id", "f.direction", time(F.col("f.shift.since")).alias("since"), time(F.col("f.shift.detected")).alias("detected"))
