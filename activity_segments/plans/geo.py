"""Spatial jobs over a data folder: antennas in cities and city-level activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_segments.operators import geo
from activity_segments.plans import inputs


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    antennas = inputs.accepted_antennas(spark, data_dir)
    cities = inputs.accepted_cities(spark, data_dir)
    return geo.city_antennas(antennas, cities)


def antennas_in_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.antennas_in_cities(inputs.accepted_antennas(spark, data_dir), inputs.accepted_cities(spark, data_dir))


def city_slot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.city_slot_activity(inputs.accepted_events(spark, data_dir), _pairs(spark, data_dir))


def city_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = inputs.accepted_cities(spark, data_dir)
    return geo.city_event_totals(inputs.accepted_events(spark, data_dir), cities, _pairs(spark, data_dir))


def city_visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visitors of every city by gender and socioeconomic level, with subtotals."""
    events, clients = inputs.accepted_events(spark, data_dir), inputs.accepted_clients(spark, data_dir)
    return geo.city_visitor_groups(events, clients, _pairs(spark, data_dir))


def antennas_without_city(spark: SparkSession, data_dir: str) -> DataFrame:
    antennas = inputs.accepted_antennas(spark, data_dir)
    return geo.antennas_without_city(inputs.accepted_events(spark, data_dir), _pairs(spark, data_dir), antennas)


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many residents of each city spend their working hours in which city."""
    return geo.commuter_flows(inputs.accepted_events(spark, data_dir), _pairs(spark, data_dir))


# Reference SQL (DuckDB) stating what each job returns, over the raw tables.

ANTENNAS_IN_CITIES_SQL = f"""
SELECT a.antenna_id, a.lng, a.lat, c.city_name, c.population
FROM ({inputs.ACCEPTED_ANTENNAS_SQL}) AS a, ({inputs.ACCEPTED_CITIES_SQL}) AS c
WHERE len(list_filter(range(1, len(c.boundary)), lambda i:
        ((c.boundary[i].lat <= a.lat) <> (c.boundary[i + 1].lat <= a.lat))
        AND a.lng < (c.boundary[i + 1].lng - c.boundary[i].lng) * (a.lat - c.boundary[i].lat)
                    / (c.boundary[i + 1].lat - c.boundary[i].lat) + c.boundary[i].lng)) % 2 = 1
"""

_PAIRS = f"(SELECT DISTINCT antenna_id, city_name FROM ({ANTENNAS_IN_CITIES_SQL}) AS placed) AS pairs"
_EVENTS = f"({inputs.ACCEPTED_EVENTS_SQL}) AS events"

CITY_SLOT_ACTIVITY_SQL = f"""
SELECT city_name, CAST(24 * (isodow(ts) - 1) + hour(ts) AS INTEGER) AS slot, count(*) AS events,
       count(DISTINCT client_id) AS clients
FROM {_EVENTS} JOIN {_PAIRS} USING (antenna_id)
GROUP BY 1, 2
"""

CITY_EVENT_TOTALS_SQL = f"""
WITH names AS (SELECT city_name, max(population) AS population FROM ({inputs.ACCEPTED_CITIES_SQL}) AS c GROUP BY 1),
     inside AS (SELECT city_name, count(DISTINCT antenna_id) AS antennas FROM {_PAIRS} GROUP BY 1),
     activity AS (SELECT city_name, count(*) AS events, count(DISTINCT client_id) AS clients
                  FROM {_EVENTS} JOIN {_PAIRS} USING (antenna_id) GROUP BY 1)
SELECT n.city_name, n.population, coalesce(i.antennas, 0) AS antennas, coalesce(a.events, 0) AS events,
       coalesce(a.clients, 0) AS clients,
       CASE WHEN n.population <> 0 THEN 1000.0 * coalesce(a.events, 0) / n.population END AS per_thousand
FROM names AS n LEFT JOIN inside AS i USING (city_name) LEFT JOIN activity AS a USING (city_name)
"""

ANTENNAS_WITHOUT_CITY_SQL = f"""
SELECT antenna_id,
       antenna_id IN (SELECT antenna_id FROM ({inputs.ACCEPTED_ANTENNAS_SQL}) AS s) AS has_site,
       count(*) AS events
FROM {_EVENTS}
WHERE antenna_id NOT IN (SELECT antenna_id FROM {_PAIRS})
GROUP BY antenna_id
"""

CITY_VISITOR_GROUPS_SQL = f"""
SELECT city_name, CAST(ts AS DATE) AS day, gender, socioeconomic_level, count(DISTINCT client_id) AS clients
FROM {_EVENTS} JOIN {_PAIRS} USING (antenna_id) JOIN ({inputs.ACCEPTED_CLIENTS_SQL}) AS clients USING (client_id)
GROUP BY GROUPING SETS ((city_name, day, gender, socioeconomic_level), (city_name, day, gender), (city_name, day, socioeconomic_level), (city_name, day))
"""

_REGULAR_ANTENNA = """
SELECT client_id, antenna_id FROM {events} WHERE {hours} GROUP BY client_id, antenna_id
QUALIFY row_number() OVER (PARTITION BY client_id
                           ORDER BY count(DISTINCT (isodow(ts), hour(ts))) DESC, count(*) DESC, antenna_id) = 1
"""

COMMUTER_FLOWS_SQL = f"""
WITH homes AS ({_REGULAR_ANTENNA.format(events=_EVENTS, hours="hour(ts) IN (22, 23, 0, 1, 2, 3, 4)")}),
works AS ({_REGULAR_ANTENNA.format(events=_EVENTS, hours="isodow(ts) <= 5 AND hour(ts) BETWEEN 9 AND 16")}),
placed AS (
  SELECT client_id, h.city_name AS home_city, w.city_name AS work_city
  FROM homes JOIN works USING (client_id)
  LEFT JOIN {_PAIRS.replace("AS pairs", "AS h")} ON h.antenna_id = homes.antenna_id
  LEFT JOIN {_PAIRS.replace("AS pairs", "AS w")} ON w.antenna_id = works.antenna_id
),
residents AS (SELECT home_city AS city, count(DISTINCT client_id) AS n FROM placed GROUP BY 1)
SELECT home_city, work_city, count(DISTINCT client_id) AS clients, count(DISTINCT client_id) / any_value(n) AS share
FROM placed JOIN residents ON home_city IS NOT DISTINCT FROM city
GROUP BY home_city, work_city
"""
