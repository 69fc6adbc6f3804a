"""Validation jobs over a data folder: scan, validate, quarantine, summarise.

Each job takes the Spark session and the data folder and returns a DataFrame.
Jobs that must leave tables behind write them to a fresh folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.operators import activity, ingest
from activity_segments.plans import inputs
from activity_segments.sinks.quarantine import read_accepted, read_rejected, write_validated
from activity_segments.sources.tables import ANTENNA_FIELDS, CITY_FIELDS, CLIENT_FIELDS, EVENT_FIELDS, path_exists, read_table, scan_events
from activity_segments.storage import work_folder

EVENT_SCHEMA = "client_id string, date string, antenna_id string, ts timestamp_ntz, file_name string"
EVENT_REJECT_SCHEMA = "client_id string, date string, antenna_id string, file_name string, reason string"
CLIENT_SCHEMA = (
    "client_id string, age int, gender string, nationality string, civil_status string, socioeconomic_level string"
)
ANTENNA_SCHEMA = "antenna_id string, intensity int, lng double, lat double"
CITY_SCHEMA = "city_name string, population int, boundary array<struct<lng: double, lat: double>>"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows as whole ';' lines with their file; a missing table gives no rows."""
    path = inputs.table_path(data_dir, inputs.EVENTS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_name string, line string")
    return scan_events(read_table(spark, path, (*EVENT_FIELDS, "file_name")))


def validate_events(spark: SparkSession, data_dir: str) -> str:
    """Validate all events, writing accepted events and the quarantine; returns the folder."""
    return inputs.validated_events_folder(spark, data_dir)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events as written to the validated event table."""
    folder = validate_events(spark, data_dir)
    return read_accepted(spark, folder, ingest.EVENT_COLUMNS, EVENT_SCHEMA)


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined event rows, raw and unchanged, with a reason each."""
    folder = validate_events(spark, data_dir)
    return read_rejected(spark, folder, (*EVENT_FIELDS, "file_name"), EVENT_REJECT_SCHEMA)


def repair_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.repair_event_dates(inputs.raw_events(spark, data_dir))


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.event_timestamps(inputs.raw_events(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.validation_summary(ingest.classify_events(inputs.raw_events(spark, data_dir)))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated event table and returns it."""
    folder = work_folder(spark, "events-deduplicated")
    activity.dedupe_events(inputs.accepted_events(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def _validated_dimension(spark, classified, name, typed, raw_fields, schema) -> DataFrame:
    folder = work_folder(spark, name)
    write_validated(classified, folder, typed, {f: f"raw_{f}" for f in raw_fields})
    return read_accepted(spark, folder, typed, schema)


def ingest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscribers, written with their quarantine."""
    classified = ingest.classify_clients(inputs.raw_subscribers(spark, data_dir))
    return _validated_dimension(spark, classified, "subscribers", ingest.CLIENT_COLUMNS, CLIENT_FIELDS, CLIENT_SCHEMA)


def ingest_antennas(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = ingest.classify_antennas(inputs.raw_antennas(spark, data_dir))
    return _validated_dimension(spark, classified, "antennas", ingest.ANTENNA_COLUMNS, ANTENNA_FIELDS, ANTENNA_SCHEMA)


def ingest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = ingest.classify_cities(inputs.raw_cities(spark, data_dir))
    return _validated_dimension(spark, classified, "cities", ingest.CITY_COLUMNS, CITY_FIELDS, CITY_SCHEMA)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_events(inputs.accepted_events(spark, data_dir))


def unknown_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with accepted events but no valid subscriber row, with their events and antennas.

    Events are first reduced to one row per client, so the anti-join moves one
    row per client rather than every event.
    """
    events = inputs.accepted_events(spark, data_dir)
    per_client = events.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("antenna_id").alias("antennas")
    )
    known = inputs.accepted_clients(spark, data_dir).select("client_id").distinct()
    return per_client.join(known, "client_id", "left_anti")


def duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids with two or more valid subscriber rows: copies and distinct variants."""
    clients = inputs.accepted_clients(spark, data_dir)
    per_id = clients.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*ingest.CLIENT_COLUMNS)).alias("variants"),
    )
    return per_id.where(F.col("copies") >= 2)


# Reference SQL (DuckDB) stating what each job returns, over the raw tables.

_DATE_PATTERN = r"^([0-9]{2})(?s:.*)([0-9]{2})(?s:.*)([0-9]{4})-([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3})$"

SCAN_TABLE_SQL = """
SELECT file_name, concat_ws(';', coalesce(client_id, ''), coalesce(date, ''), coalesce(antenna_id, '')) AS line
FROM phone_events
"""

INGEST_EVENTS_SQL = inputs.ACCEPTED_EVENTS_SQL

REPAIR_EVENT_DATES_SQL = f"""
SELECT date,
       CASE WHEN regexp_full_match(date, '{_DATE_PATTERN}') THEN
         regexp_replace(date, '{_DATE_PATTERN}', '\\1/\\2/\\3-\\4:\\5:\\6.\\7')
       END AS repaired
FROM (SELECT DISTINCT date FROM phone_events WHERE date IS NOT NULL) AS dates
"""

EVENT_TIMESTAMPS_SQL = f"""
SELECT date,
       CASE WHEN TRY_CAST(mo AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(d AS INTEGER) BETWEEN 1 AND 31
                 AND TRY_CAST(mi AS INTEGER) <= 59 AND TRY_CAST(s AS INTEGER) <= 59
                 AND (TRY_CAST(h AS INTEGER) <= 23 OR (h = '24' AND mi = '00' AND s = '00' AND ms = '000'))
            THEN CAST(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1) AS TIMESTAMP)
                 + to_days(least(CAST(d AS INTEGER), day(last_day(make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1)))) - 1)
                 + to_milliseconds(((CAST(h AS BIGINT) * 60 + CAST(mi AS BIGINT)) * 60 + CAST(s AS BIGINT)) * 1000 + CAST(ms AS BIGINT))
       END AS ts
FROM (
  SELECT date, g.d AS d, g.mo AS mo, g.y AS y, g.h AS h, g.mi AS mi, g.s AS s, g.ms AS ms
  FROM (
    SELECT date, regexp_extract(date, '{_DATE_PATTERN}', ['d', 'mo', 'y', 'h', 'mi', 's', 'ms']) AS g
    FROM (SELECT DISTINCT date FROM phone_events WHERE date IS NOT NULL) AS dates
    WHERE regexp_full_match(date, '{_DATE_PATTERN}')
  ) AS parts
) AS fields
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE accepted AND raw_date <> date) AS repaired,
       count(*) FILTER (WHERE NOT accepted) AS rejected,
       count(*) - count(DISTINCT (coalesce(raw_client_id, chr(0) || 'null'), coalesce(raw_date, chr(0) || 'null'),
                                  coalesce(raw_antenna_id, chr(0) || 'null'))) AS repeated
FROM ({inputs.CLASSIFIED_EVENTS_SQL}) AS classified
GROUP BY file_name
"""

DEDUPE_EVENTS_SQL = f"""
SELECT client_id, antenna_id, ts, min(file_name) AS file_name, count(*) AS copies
FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS events
GROUP BY client_id, antenna_id, ts
"""

INGEST_CLIENTS_SQL = inputs.ACCEPTED_CLIENTS_SQL
INGEST_ANTENNAS_SQL = inputs.ACCEPTED_ANTENNAS_SQL
INGEST_CITIES_SQL = inputs.ACCEPTED_CITIES_SQL

_FILE_DATE_SQL = r"CAST(strptime(regexp_extract(file_name, '([0-9]{2}_[0-9]{2}_[0-9]{4})\.[A-Za-z]+$', 1), '%d_%m_%Y') AS DATE)"

LATE_EVENTS_SQL = f"""
SELECT client_id, antenna_id, ts, file_name, CAST(date_diff('day', CAST(ts AS DATE), {_FILE_DATE_SQL}) AS INTEGER) AS days_late
FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS events
WHERE CAST(ts AS DATE) < {_FILE_DATE_SQL}
"""

UNKNOWN_CLIENT_EVENTS_SQL = f"""
SELECT client_id, count(*) AS events, count(DISTINCT antenna_id) AS antennas
FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS events
WHERE client_id NOT IN (SELECT client_id FROM ({inputs.ACCEPTED_CLIENTS_SQL}) AS clients)
GROUP BY client_id
"""

DUPLICATE_CLIENTS_SQL = f"""
SELECT client_id, count(*) AS copies,
       count(DISTINCT (age, gender, nationality, civil_status, socioeconomic_level)) AS variants
FROM ({inputs.ACCEPTED_CLIENTS_SQL}) AS clients
GROUP BY client_id
HAVING count(*) >= 2
"""
