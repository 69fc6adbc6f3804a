"""Activity jobs over a data folder: slots, profiles, loads and rankings of accepted events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.operators import activity, profiles
from activity_segments.plans import inputs

WEEK_A = dt.date(2026, 3, 16)
"""Monday of the first full week of the event window."""
WEEK_B = dt.date(2026, 3, 23)
"""Monday of the second full week."""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.accepted_events(spark, data_dir)


def event_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.event_hour_of_week(_events(spark, data_dir))


def event_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_day_hour(_events(spark, data_dir))


def active_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.active_slots(_events(spark, data_dir))


def activity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.activity_vectors(_events(spark, data_dir))


def weekly_active_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekly_active_slots(_events(spark, data_dir))


def profile_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = profiles.weekly_active_slots(_events(spark, data_dir))
    return profiles.profile_stability(weekly, WEEK_A, WEEK_B)


def slot_event_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.slot_event_histogram(_events(spark, data_dir))


def antenna_slot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.antenna_slot_load(_events(spark, data_dir))


def antenna_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the week that carry more than 1% of an antenna's load, to plan capacity."""
    return activity.antenna_peak_hours(activity.antenna_slot_load(_events(spark, data_dir)), 1)


def antenna_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix of client moves between antennas."""
    return activity.antenna_movements(_events(spark, data_dir))


def client_antenna_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.client_antenna_reach(_events(spark, data_dir))


def top_clients_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_clients_by_events(_events(spark, data_dir), 10)


def top_antennas_by_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_antennas_by_clients(_events(spark, data_dir), 10)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_event_counts(_events(spark, data_dir))


def approx_distinct_clients_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_clients_per_antenna(_events(spark, data_dir))


def approx_distinct_clients_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_clients_per_slot(_events(spark, data_dir))


def approx_pair_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_pair_event_quantiles(_events(spark, data_dir))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.heavy_hitter_clients(_events(spark, data_dir))


def client_home_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.client_home_antenna(_events(spark, data_dir))


def antenna_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.antenna_profiles(profiles.active_slots(_events(spark, data_dir)))


def compare_antennas(spark: SparkSession, data_dir: str, a: str = "A07", b: str = "A13") -> DataFrame:
    """Weekly shape of antenna ``a`` (business district) against ``b`` (the probe's antenna)."""
    events = _events(spark, data_dir).where(F.col("antenna_id").isin(a, b))
    shapes = profiles.antenna_profiles(profiles.active_slots(events))
    return profiles.compare_vectors(profiles.pick_vectors(shapes, "antenna_id", a, b, "profile"), 24)


# Reference SQL (DuckDB) stating what each job returns, over the raw tables.

_EVENTS = f"({inputs.ACCEPTED_EVENTS_SQL}) AS events"
_SLOT = "CAST(24 * (isodow(ts) - 1) + hour(ts) AS INTEGER)"
_FILE_DATE = r"CAST(strptime(regexp_extract(file_name, '([0-9]{2}_[0-9]{2}_[0-9]{4})\.[A-Za-z]+$', 1), '%d_%m_%Y') AS DATE)"

EVENT_HOUR_OF_WEEK_SQL = f"SELECT client_id, antenna_id, ts, {_SLOT} AS slot FROM {_EVENTS}"

EVENT_DAY_HOUR_SQL = f"""
SELECT '#' || isodow(ts) || ';' || hour(ts) AS label, count(*) AS events FROM {_EVENTS} GROUP BY 1
"""

ACTIVE_SLOTS_SQL = f"""
SELECT client_id, antenna_id, list_sort(list_distinct(list({_SLOT}))) AS slots
FROM {_EVENTS} GROUP BY client_id, antenna_id
"""

ACTIVITY_VECTORS_SQL = f"""
SELECT client_id, antenna_id,
       list_transform(range(168), lambda i: CASE WHEN list_contains(slots, CAST(i AS INTEGER)) THEN 1.0 ELSE 0.0 END) AS features,
       CAST(len(slots) AS INTEGER) AS active
FROM ({ACTIVE_SLOTS_SQL}) AS profiles
"""

WEEKLY_ACTIVE_SLOTS_SQL = f"""
SELECT client_id, antenna_id, CAST(date_trunc('week', ts) AS DATE) AS week_start,
       list_sort(list_distinct(list({_SLOT}))) AS slots
FROM {_EVENTS} GROUP BY 1, 2, 3
"""

PROFILE_STABILITY_SQL = f"""
SELECT a.client_id, a.antenna_id, CAST(len(a.slots) AS INTEGER) AS week_a, CAST(len(b.slots) AS INTEGER) AS week_b,
       CAST(len(list_intersect(a.slots, b.slots)) AS INTEGER) AS common,
       len(list_intersect(a.slots, b.slots)) / (len(a.slots) + len(b.slots) - len(list_intersect(a.slots, b.slots))) AS jaccard
FROM ({WEEKLY_ACTIVE_SLOTS_SQL}) AS a
JOIN ({WEEKLY_ACTIVE_SLOTS_SQL}) AS b USING (client_id, antenna_id)
WHERE a.week_start = DATE '2026-03-16' AND b.week_start = DATE '2026-03-23'
"""

SLOT_EVENT_HISTOGRAM_SQL = f"""
SELECT CAST(g.slot AS INTEGER) AS slot, coalesce(h.events, 0) AS events, coalesce(h.clients, 0) AS clients,
       coalesce(h.pairs, 0) AS pairs
FROM (SELECT range AS slot FROM range(168)) AS g
LEFT JOIN (
  SELECT {_SLOT} AS slot, count(*) AS events, count(DISTINCT client_id) AS clients,
         count(DISTINCT (client_id, antenna_id)) AS pairs
  FROM {_EVENTS} GROUP BY 1
) AS h ON g.slot = h.slot
"""

ANTENNA_SLOT_LOAD_SQL = f"""
SELECT antenna_id, {_SLOT} AS slot, count(*) AS events, count(DISTINCT client_id) AS clients
FROM {_EVENTS} GROUP BY 1, 2
"""

CLIENT_ANTENNA_REACH_SQL = f"""
SELECT client_id, count(DISTINCT antenna_id) AS antennas, count(*) AS events,
       count(DISTINCT {_SLOT}) AS slots, count(DISTINCT CAST(ts AS DATE)) AS days
FROM {_EVENTS} GROUP BY client_id
"""

TOP_CLIENTS_BY_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, client_id) AS INTEGER) AS rank, client_id, events,
       events / (SELECT count(*) FROM {_EVENTS}) AS share
FROM (SELECT client_id, count(*) AS events FROM {_EVENTS} GROUP BY client_id) AS c
QUALIFY rank <= 10
"""

TOP_ANTENNAS_BY_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clients DESC, events DESC, antenna_id) AS INTEGER) AS rank,
       antenna_id, clients, events
FROM (SELECT antenna_id, count(DISTINCT client_id) AS clients, count(*) AS events FROM {_EVENTS} GROUP BY 1) AS a
QUALIFY rank <= 10
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, antenna_id, count(*) AS events, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE {_FILE_DATE} > CAST(ts AS DATE)) AS late
FROM {_EVENTS} GROUP BY 1, 2
"""

ANTENNA_PROFILES_SQL = f"""
WITH p AS ({ACTIVE_SLOTS_SQL}),
     totals AS (SELECT antenna_id, count(*) AS pairs FROM p GROUP BY antenna_id),
     grid AS (SELECT t.antenna_id, t.pairs, s.range AS slot FROM totals AS t CROSS JOIN range(168) AS s),
     hits AS (SELECT antenna_id, slot, count(*) AS n
              FROM (SELECT antenna_id, unnest(slots) AS slot FROM p) AS exploded GROUP BY antenna_id, slot)
SELECT antenna_id, pairs, list(coalesce(n, 0) / pairs ORDER BY grid.slot) AS profile
FROM grid LEFT JOIN hits USING (antenna_id, slot)
GROUP BY antenna_id, pairs
"""

COMPARE_ANTENNAS_SQL = f"""
WITH p AS ({ANTENNA_PROFILES_SQL}),
     a AS (SELECT profile FROM p WHERE antenna_id = 'A07'),
     b AS (SELECT profile FROM p WHERE antenna_id = 'A13')
SELECT CAST(s.slot AS INTEGER) AS slot, CAST(s.slot // 24 AS INTEGER) AS block, CAST(s.slot % 24 AS INTEGER) AS "offset",
       coalesce((SELECT profile[s.slot + 1] FROM a), 0.0) AS a,
       coalesce((SELECT profile[s.slot + 1] FROM b), 0.0) AS b,
       coalesce((SELECT profile[s.slot + 1] FROM a), 0.0) - coalesce((SELECT profile[s.slot + 1] FROM b), 0.0) AS diff
FROM (SELECT range AS slot FROM range(168)) AS s
"""

CLIENT_HOME_ANTENNA_SQL = f"""
SELECT client_id, antenna_id, night_slots, night_events
FROM (SELECT client_id, antenna_id, count(DISTINCT {_SLOT}) AS night_slots, count(*) AS night_events
      FROM {_EVENTS} WHERE hour(ts) IN (22, 23, 0, 1, 2, 3, 4, 5) GROUP BY client_id, antenna_id) AS nights
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY night_slots DESC, night_events DESC, antenna_id) = 1
"""

ANTENNA_PEAK_HOURS_SQL = f"""
SELECT antenna_id, slot, events, events / load AS share
FROM (SELECT antenna_id, slot, events, sum(events) OVER (PARTITION BY antenna_id) AS load
      FROM ({ANTENNA_SLOT_LOAD_SQL}) AS loads) AS totals
WHERE 100 * events > load
"""

ANTENNA_MOVEMENTS_SQL = f"""
SELECT from_antenna, to_antenna, count(*) AS moves, count(DISTINCT client_id) AS clients
FROM (SELECT client_id, antenna_id AS to_antenna,
             lag(antenna_id) OVER (PARTITION BY client_id ORDER BY ts, antenna_id) AS from_antenna
      FROM {_EVENTS}) AS steps
WHERE from_antenna <> to_antenna
GROUP BY from_antenna, to_antenna
"""
