"""Antenna traffic split among the sectors of a site.

Events name the antenna site only. The radio equipment counts connections per
sector and hour, which says how an hour's events are spread by direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_segments.functions.text import trim_blank
from activity_segments.operators.contracts import calendar_day
from activity_segments.sources.tables import COUNTER_FIELDS

COUNTER_COLUMNS = ("antenna_id", "azimuth", "day", "hour", "connections")


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def classify_counters(raw: DataFrame) -> DataFrame:
    """Parse counter rows: a direction from 0 to 360 degrees (360 is 0), an existing hour and a count.

    Keeps every input row with its raw fields as ``raw_*``; ``reason`` is null for accepted rows.
    """
    azimuth, hour, connections = (trim_blank(f"raw_{f}") for f in ("azimuth", "hour", "connections"))
    degrees = _whole_number(azimuth)
    hour_of_day = F.when(hour.rlike(r"\A.{10}-([01][0-9]|2[0-3])\z"), F.substring(hour, 12, 2).try_cast("int"))
    typed = raw.select(*(F.col(f).alias(f"raw_{f}") for f in COUNTER_FIELDS)).select(
        "*",
        F.col("raw_antenna_id").alias("antenna_id"),
        F.when(degrees <= 360, degrees % 360).cast("int").alias("azimuth"),
        F.when(hour_of_day.isNotNull(), calendar_day(F.substring(hour, 1, 10))).alias("day"),
        hour_of_day.alias("hour"),
        _whole_number(connections).alias("connections"),
    )
    reason = (
        F.when(F.col("azimuth").isNull(), "azimuth is not a whole number from 0 to 360")
        .when(F.col("day").isNull(), "hour is not an existing dd/MM/yyyy-HH")
        .when(F.col("connections").isNull(), "connections are not a whole number")
    )
    return typed.withColumn("reason", reason)


def sector_traffic(events: DataFrame, counters: DataFrame) -> DataFrame:
    """Events of each antenna by direction: antenna_id, azimuth, events, share of the antenna's events.

    Each hour's events are split in proportion to the connections counted in it;
    a restated hour takes its largest count. Hours without connections are split
    like the antenna's connections over all hours. Where there are none either,
    events have no direction (azimuth null). Sectors without events have a row too.

    Events are counted per antenna and hour before they meet the counters, and a
    site has at most 360 directions, so no row or group grows with the events.
    """
    hourly = events.groupBy("antenna_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.count("*").alias("n"))
    latest = counters.groupBy("antenna_id", "azimuth", "day", "hour").agg(F.max("connections").alias("weight"))
    parts = lambda rows, keys, name: rows.groupBy(*keys).agg(
        F.collect_list(F.struct("azimuth", F.col("weight").cast("double").alias("weight"))).alias(name), F.sum("weight").alias(f"{name}_total")
    )
    by_hour = parts(latest, ["antenna_id", "day", "hour"], "own")
    by_site = parts(latest.groupBy("antenna_id", "azimuth").agg(F.sum("weight").alias("weight")), ["antenna_id"], "usual")
    joined = hourly.join(by_hour, ["antenna_id", "day", "hour"], "left").join(by_site, "antenna_id", "left")

    nowhere = F.array(F.struct(F.lit(None).cast("int").alias("azimuth"), F.lit(1.0).alias("weight")))
    scaled = lambda name: F.transform(name, lambda p: F.struct(p["azimuth"].alias("azimuth"), (p["weight"] / F.col(f"{name}_total")).alias("weight")))
    split = F.when(F.col("own_total") > 0, scaled("own")).when(F.col("usual_total") > 0, scaled("usual")).otherwise(nowhere)
    idle = F.transform("usual", lambda p: F.struct(p["azimuth"].alias("azimuth"), F.lit(0.0).alias("weight")))
    rows = joined.select("antenna_id", "n", F.explode(F.concat(split, F.coalesce(idle, F.slice(nowhere, 1, 0)))).alias("part"))
    sectors = rows.groupBy("antenna_id", F.col("part.azimuth").alias("azimuth")).agg(F.sum(F.col("n") * F.col("part.weight")).alias("events"))
    totals = hourly.groupBy("antenna_id").agg(F.sum("n").alias("total"))
    return sectors.join(totals, "antenna_id").select("antenna_id", "azimuth", "events", (F.col("events") / F.col("total")).alias("share"))
