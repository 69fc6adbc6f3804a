"""Antennas placed in city polygons, and event activity rolled up per city.

Antennas and cities meet by an equi-join on grid cells. Every city picks the
grid whose cells are at least twice its extent, so it touches four cells at
most; every antenna lies in one cell of each grid. Only antennas in a city's
cells are tested against its boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_segments.functions.dates import hour_of_week
from activity_segments.functions.geometry import boundary_box, contains_point
from activity_segments.operators.activity import most_regular_antenna
from activity_segments.storage import stash

PAIR_BROADCAST_LIMIT = 1_000_000
"""Most (antenna, city) pairs broadcast in event roll-ups."""


GRIDS = (*(4.0**k for k in range(-5, 5)), float("inf"))
"""Cell sizes in degrees. Cities too large for the others share the one cell of the last grid."""


def _cell(grid: Column, value: Column) -> Column:
    """Number of the cell that holds a coordinate."""
    return F.floor(value / F.element_at(F.lit(list(GRIDS)), grid))


def _polygon_cells(cities: DataFrame) -> DataFrame:
    """Cities with one row for each grid cell in which a point of theirs can lie.

    A point inside needs a latitude within those of the vertices. For a closed
    ring the same holds for longitudes, but for rounding: where an edge crosses
    a latitude may lie just beyond its end, so the box is a little wider. A ring
    that isn't closed may also hold points far west of it; it is found by
    latitude alone.
    """
    boxed = cities.select("city_name", "population", "boundary", *boundary_box("boundary"))
    ring = F.col("boundary")
    closed = F.element_at(ring, 1) == F.element_at(ring, -1)
    slack = F.greatest(F.abs("min_lng"), F.abs("max_lng")) * 1e-9
    west, east = F.when(closed, F.col("min_lng") - slack), F.when(closed, F.col("max_lng") + slack)
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.coalesce(east - west, F.lit(0.0)))
    fitting = F.filter(F.sequence(F.lit(1), F.lit(len(GRIDS))), lambda g: F.element_at(F.lit(list(GRIDS)), g) >= 2 * F.col("extent"))
    gridded = boxed.select("*", west.alias("west"), east.alias("east"), extent.alias("extent")).withColumn("grid", F.get(fitting, 0))
    ends = lambda *values: F.array_distinct(F.array(*(F.coalesce(_cell(F.col("grid"), F.col(v)), F.lit(0)) for v in values)))
    return (
        gridded.select("*", F.explode(ends("west", "east")).alias("column"), F.col("west").isNotNull().alias("by_column"))
        .select("city_name", "population", "boundary", "min_lat", "max_lat", "grid", "by_column", "column", F.explode(ends("min_lat", "max_lat")).alias("row"))
    )


def _point_cells(antennas: DataFrame) -> DataFrame:
    """Antennas with one row for each cell that they lie in, with and without the cell's column."""
    grids = F.explode(F.sequence(F.lit(1), F.lit(len(GRIDS))))
    points = antennas.select("antenna_id", "lng", "lat", grids.alias("grid")).withColumn("by_column", F.explode(F.array(F.lit(True), F.lit(False))))
    column = F.when(F.col("by_column"), _cell(F.col("grid"), F.col("lng"))).otherwise(F.lit(0))
    return points.select("*", column.alias("column"), _cell(F.col("grid"), F.col("lat")).alias("row"))


def antennas_in_cities(antennas: DataFrame, cities: DataFrame) -> DataFrame:
    """Every (antenna row, city row) pair whose boundary contains the antenna (even-odd rule).

    Output: antenna_id, lng, lat, city_name, population. Repeated rows on
    either side repeat the pair; a point in two overlapping cities gives two.
    """
    near = _polygon_cells(cities).join(_point_cells(antennas), ["grid", "by_column", "column", "row"])
    inside = (F.col("lat") >= F.col("min_lat")) & (F.col("lat") < F.col("max_lat")) & contains_point("boundary", "lng", "lat")
    return near.where(inside).select("antenna_id", "lng", "lat", "city_name", "population")


def city_antennas(antennas: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (antenna_id, city_name) pairs of antennas lying in cities."""
    return antennas_in_cities(antennas, cities).select("antenna_id", "city_name").distinct()


def _lookup(pairs: DataFrame) -> DataFrame:
    """Broadcast the pair table when its row count is within the limit."""
    return F.broadcast(pairs) if pairs.count() <= PAIR_BROADCAST_LIMIT else pairs


def city_slot_activity(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per (city, slot) with events: events and distinct clients on antennas inside the city.

    Events are reduced to (antenna, slot, client) counts before the join, so
    the join moves one row per active client-hour rather than every event.
    """
    per_client = (
        events.select("client_id", "antenna_id", hour_of_week("ts").alias("slot"))
        .groupBy("antenna_id", "slot", "client_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    joined = per_client.join(_lookup(pairs), "antenna_id", "inner")
    return joined.groupBy("city_name", "slot").agg(
        F.sum("events").alias("events"), F.count_distinct("client_id").alias("clients")
    )


def city_visitor_groups(events: DataFrame, clients: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct clients per city and day, by gender and socioeconomic level, with all subtotals.

    A null gender or level stands for all of them. Clients without a subscriber row don't count.
    """
    seen = events.select("client_id", "antenna_id", F.to_date("ts").alias("day")).distinct()
    visits = seen.join(_lookup(pairs), "antenna_id").select("client_id", "city_name", "day").distinct()
    groups = clients.select("client_id", "gender", "socioeconomic_level").distinct()
    place, gender, level = [F.col("city_name"), F.col("day")], F.col("gender"), F.col("socioeconomic_level")
    sets = [[*place, gender, level], [*place, gender], [*place, level], place]
    return visits.join(groups, "client_id").groupingSets(sets, *place, gender, level).agg(F.count_distinct("client_id").alias("clients"))


def city_event_totals(events: DataFrame, cities: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per city name (all of them): antennas inside, their events, distinct clients, events per 1,000 inhabitants.

    A name listed more than once takes its largest population.
    """
    names = cities.groupBy("city_name").agg(F.max("population").alias("population"))
    per_client = events.groupBy("antenna_id", "client_id").agg(F.count(F.lit(1)).alias("events"))
    joined = per_client.join(_lookup(pairs), "antenna_id", "inner")
    activity = joined.groupBy("city_name").agg(
        F.sum("events").alias("events"), F.count_distinct("client_id").alias("clients")
    )
    antennas = pairs.groupBy("city_name").agg(F.count_distinct("antenna_id").alias("antennas"))
    zero = F.lit(0).cast("long")
    out = names.join(antennas, "city_name", "left").join(activity, "city_name", "left")
    events_col = F.coalesce(F.col("events"), zero)
    return out.select(
        "city_name",
        "population",
        F.coalesce(F.col("antennas"), zero).alias("antennas"),
        events_col.alias("events"),
        F.coalesce(F.col("clients"), zero).alias("clients"),
        F.when(F.col("population") != 0, F.try_divide(events_col * 1000.0, F.col("population"))).alias("per_thousand"),
    )


def antennas_without_city(events: DataFrame, pairs: DataFrame, antennas: DataFrame) -> DataFrame:
    """Antenna ids of accepted events outside every city: whether a site row exists, and their events."""
    per_antenna = events.groupBy("antenna_id").agg(F.count(F.lit(1)).alias("events"))
    outside = per_antenna.join(pairs.select("antenna_id").distinct(), "antenna_id", "left_anti")
    sites = antennas.select("antenna_id").distinct().withColumn("has_site", F.lit(True))
    return outside.join(sites, "antenna_id", "left").select(
        "antenna_id", F.coalesce(F.col("has_site"), F.lit(False)).alias("has_site"), "events"
    )


def commuter_flows(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Residents of each city by the city in which they work, with their share of all residents.

    Home is a client's most regular antenna from 22:00 to 04:59, its workplace
    that from Monday to Friday, 09:00 to 16:59; clients lacking either don't
    count. The city is null for antennas in none. A client whose antenna lies in
    several cities counts in each of them.

    Clients are counted per pair of antennas first, so cities join a table whose
    size depends on the network only.
    """
    hour = F.hour("ts")
    homes = most_regular_antenna(events.where((hour >= 22) | (hour <= 4))).select("client_id", F.col("antenna_id").alias("home"))
    office = (F.weekday("ts") <= 4) & hour.between(9, 16)
    works = most_regular_antenna(events.where(office)).select("client_id", F.col("antenna_id").alias("work"))
    ways = stash(homes.join(works, "client_id").groupBy("home", "work").agg(F.count("*").alias("clients")), "commuters")

    home_city = pairs.select(F.col("antenna_id").alias("home"), F.col("city_name").alias("home_city"))
    work_city = pairs.select(F.col("antenna_id").alias("work"), F.col("city_name").alias("work_city"))
    living = ways.join(home_city, "home", "left")
    flows = living.join(work_city, "work", "left").groupBy("home_city", "work_city").agg(F.sum("clients").alias("clients"))
    residents = living.groupBy(F.col("home_city").alias("city")).agg(F.sum("clients").alias("residents"))
    return flows.join(residents, F.col("home_city").eqNullSafe(F.col("city"))).select(
        "home_city", "work_city", "clients", (F.col("clients") / F.col("residents")).alias("share")
    )
