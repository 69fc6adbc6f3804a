"""The landed tables of a data folder, raw and validated.

A data folder holds ``phone_events``, ``subscribers``, ``antenna_sites``,
``city_bounds``, ``contract_periods`` and ``sector_counters`` as Parquet (``<name>.parquet``) or as delivered ';' files in a
folder ``<name>``, every column raw text. Only the columns a job needs
are read, so the scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_segments.operators import contracts, ingest
from activity_segments.sinks.quarantine import write_validated
from activity_segments.sources.tables import (
    ANTENNA_FIELDS,
    CITY_FIELDS,
    CLIENT_FIELDS,
    CONTRACT_FIELDS,
    COUNTER_FIELDS,
    EVENT_FIELDS,
    path_exists,
    read_delimited_files,
    read_table,
    spread_scan,
)
from activity_segments.storage import work_folder

EVENTS = "phone_events"
SUBSCRIBERS = "subscribers"
ANTENNAS = "antenna_sites"
CITIES = "city_bounds"
CONTRACTS = "contract_periods"
COUNTERS = "sector_counters"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, data_dir: str, name: str, fields: tuple[str, ...]) -> DataFrame:
    """A landed Parquet table or, where there is none, the delivered ';' files in the folder ``name``."""
    path = table_path(data_dir, name)
    delivered = f"{data_dir.rstrip('/')}/{name}"
    if not path_exists(spark, path) and path_exists(spark, delivered):
        return read_delimited_files(spark, delivered, tuple(f for f in fields if f != "file_name")).select(*fields)
    return read_table(spark, path, fields)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(_raw(spark, data_dir, EVENTS, (*EVENT_FIELDS, "file_name")))


def raw_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir, SUBSCRIBERS, CLIENT_FIELDS)


def raw_antennas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir, ANTENNAS, ANTENNA_FIELDS)


def raw_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir, CITIES, CITY_FIELDS)


def raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir, CONTRACTS, CONTRACT_FIELDS)


def raw_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir, COUNTERS, COUNTER_FIELDS)


EVENT_SCHEMA = "client_id string, date string, antenna_id string, ts timestamp_ntz, file_name string"


def validated_events_folder(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Validate the events into a new folder, accepted rows and quarantine in one pass."""
    folder = folder or work_folder(spark, "validated-events")
    raw = {f: f"raw_{f}" for f in EVENT_FIELDS} | {"file_name": "file_name"}
    write_validated(ingest.classify_events(raw_events(spark, data_dir)), folder, ingest.EVENT_COLUMNS, raw)
    return folder


def accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated events: client_id, date, antenna_id, ts, file_name."""
    return ingest.ingest_events(raw_events(spark, data_dir))


def accepted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_clients(raw_subscribers(spark, data_dir))


def accepted_antennas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_antennas(raw_antennas(spark, data_dir))


def accepted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_cities(raw_cities(spark, data_dir))


def accepted_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract periods with typed dates: client_id, start_date, end_date, plan."""
    return contracts.contract_periods(raw_contracts(spark, data_dir))


# Reference SQL (DuckDB) for the validated tables, used by tests to check the
# Spark jobs against an independent formulation over the same raw tables.

CLASSIFIED_EVENTS_SQL = r"""
SELECT raw_client_id, raw_date, raw_antenna_id, file_name,
       g.c AS client_id,
       g.d || '/' || g.mo || '/' || g.y || '-' || g.h || ':' || g.mi || ':' || g.s || '.' || g.ms AS date,
       g.a AS antenna_id,
       CASE WHEN ok THEN
         CAST(make_date(TRY_CAST(g.y AS INTEGER), TRY_CAST(g.mo AS INTEGER), 1) AS TIMESTAMP)
         + to_days(least(TRY_CAST(g.d AS INTEGER),
                         day(last_day(make_date(TRY_CAST(g.y AS INTEGER), TRY_CAST(g.mo AS INTEGER), 1)))) - 1)
         + to_milliseconds(((TRY_CAST(g.h AS BIGINT) * 60 + TRY_CAST(g.mi AS BIGINT)) * 60 + TRY_CAST(g.s AS BIGINT)) * 1000
                           + TRY_CAST(g.ms AS BIGINT))
       END AS ts,
       ok AS accepted
FROM (
  SELECT *,
         g.c <> ''
         AND TRY_CAST(g.mo AS INTEGER) BETWEEN 1 AND 12
         AND TRY_CAST(g.d AS INTEGER) BETWEEN 1 AND 31
         AND TRY_CAST(g.mi AS INTEGER) <= 59
         AND TRY_CAST(g.s AS INTEGER) <= 59
         AND (TRY_CAST(g.h AS INTEGER) <= 23 OR (g.h = '24' AND g.mi = '00' AND g.s = '00' AND g.ms = '000')) AS ok
  FROM (
    SELECT client_id AS raw_client_id, date AS raw_date, antenna_id AS raw_antenna_id, file_name,
           regexp_extract(
             concat_ws(';', coalesce(client_id, ''), coalesce(date, ''), coalesce(antenna_id, '')),
             '^[\x00-\x20]*([0-9]{7}[A-Z]);([0-9]{2})(?s:.*)([0-9]{2})(?s:.*)([0-9]{4})-([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3});(A[0-9]{2})[\x00-\x20]*$',
             ['c', 'd', 'mo', 'y', 'h', 'mi', 's', 'ms', 'a']) AS g
    FROM phone_events
  ) AS parsed
) AS checked
"""
"""Every event row: raw fields, parsed fields, lenient ts and whether it is accepted."""

ACCEPTED_EVENTS_SQL = f"""
SELECT client_id, date, antenna_id, ts, file_name FROM ({CLASSIFIED_EVENTS_SQL}) AS classified WHERE accepted
"""
"""Accepted events: client_id, canonical date, antenna_id, ts, file_name."""

_FIELDS_SQL = r"""list_transform(string_split(regexp_replace({line}, ';+$', ''), ';'),
                  lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"""

_INT_OK = r"(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS INTEGER) IS NOT NULL)"
_DEC_OK = r"(regexp_full_match({v}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))"

ACCEPTED_CLIENTS_SQL = f"""
SELECT f[1] AS client_id, CAST(f[2] AS INTEGER) AS age, f[3] AS gender, f[4] AS nationality,
       f[5] AS civil_status, f[6] AS socioeconomic_level
FROM (
  SELECT {_FIELDS_SQL.format(line="concat_ws(';', coalesce(client_id, ''), coalesce(age, ''), coalesce(gender, ''), coalesce(nationality, ''), coalesce(civil_status, ''), coalesce(socioeconomic_level, ''))")} AS f
  FROM subscribers
) AS parsed
WHERE len(f) = 6 AND {_INT_OK.format(v="f[2]")}
"""
"""Accepted subscribers with an integer age."""

ACCEPTED_ANTENNAS_SQL = f"""
SELECT f[1] AS antenna_id, CAST(f[2] AS INTEGER) AS intensity, CAST(f[3] AS DOUBLE) AS lng, CAST(f[4] AS DOUBLE) AS lat
FROM (
  SELECT {_FIELDS_SQL.format(line="concat_ws(';', coalesce(antenna_id, ''), coalesce(intensity, ''), coalesce(x, ''), coalesce(y, ''))")} AS f
  FROM antenna_sites
) AS parsed
WHERE len(f) = 4 AND {_INT_OK.format(v="f[2]")} AND {_DEC_OK.format(v="f[3]")} AND {_DEC_OK.format(v="f[4]")}
"""
"""Accepted antennas: integer intensity, decimal lng (x) and lat (y)."""

_TRIMMED = r"regexp_replace({v}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_VERTEX_OK = " AND ".join(
    [
        "len(string_split(f[{i}], ',')) >= 2",
        _DEC_OK.format(v=_TRIMMED.format(v="string_split(f[{i}], ',')[1]")),
        _DEC_OK.format(v=_TRIMMED.format(v="string_split(f[{i}], ',')[2]")),
    ]
)
_VERTEX = (
    "{{'lng': CAST(" + _TRIMMED.format(v="string_split(f[{i}], ',')[1]") + " AS DOUBLE), "
    "'lat': CAST(" + _TRIMMED.format(v="string_split(f[{i}], ',')[2]") + " AS DOUBLE)}}"
)

ACCEPTED_CITIES_SQL = f"""
SELECT f[1] AS city_name, CAST(f[2] AS INTEGER) AS population,
       [{", ".join(_VERTEX.format(i=i) for i in range(3, 8))}] AS boundary
FROM (
  SELECT {_FIELDS_SQL.format(line="concat_ws(';', coalesce(city_name, ''), coalesce(population, ''), coalesce(x1, ''), coalesce(x2, ''), coalesce(x3, ''), coalesce(x4, ''), coalesce(x5, ''))")} AS f
  FROM city_bounds
) AS parsed
WHERE len(f) = 7 AND {_INT_OK.format(v="f[2]")} AND {" AND ".join(_VERTEX_OK.format(i=i) for i in range(3, 8))}
"""
"""Accepted cities with their five vertices as a list of (lng, lat)."""

_DAY_SQL = r"CASE WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST({v}[7:10] || '-' || {v}[4:5] || '-' || {v}[1:2] AS DATE) END"

ACCEPTED_CONTRACTS_SQL = f"""
SELECT client_id, first AS start_date, last AS end_date, plan
FROM (SELECT c AS client_id, {_DAY_SQL.format(v="s")} AS first, {_DAY_SQL.format(v="e")} AS last, coalesce(e, '') = '' AS running, p AS plan
      FROM (SELECT {_TRIMMED.format(v="client_id")} AS c, {_TRIMMED.format(v="start_date")} AS s,
                   {_TRIMMED.format(v="end_date")} AS e, {_TRIMMED.format(v="plan")} AS p FROM contract_periods) AS trimmed) AS parsed
WHERE first IS NOT NULL AND (running OR last >= first)
"""
"""Contract periods whose days exist and are in order."""
