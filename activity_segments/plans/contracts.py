"""Jobs about contracts over a data folder: typed periods, churn and the removal of former clients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from activity_segments.operators import churn, contracts, erasure, ingest, profiles
from activity_segments.plans import activity, inputs, segments
from activity_segments.plans.ingest import EVENT_REJECT_SCHEMA
from activity_segments.sinks.quarantine import read_accepted, read_rejected, write_validated
from activity_segments.sources.tables import CONTRACT_FIELDS, EVENT_FIELDS
from activity_segments.storage import OwnFolder, work_folder

CONTRACT_SCHEMA = "client_id string, start_date date, end_date date, plan string"

LAST_EVENT_DAY = dt.date(2026, 3, 29)
"""The day on which clients must be under contract to count."""

LEAVES_BY = dt.date(2026, 6, 29)
"""A client leaves if its contracts end on or before this day."""

EXPORT_DAY = dt.date(2026, 6, 30)
"""The day of the contract export; clients without a contract after it are former clients."""


def ingest_contract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract periods with typed dates, written with their quarantine."""
    folder = work_folder(spark, "contract-periods")
    classified = contracts.classify_contract_periods(inputs.raw_contracts(spark, data_dir))
    write_validated(classified, folder, contracts.CONTRACT_COLUMNS, {f: f"raw_{f}" for f in CONTRACT_FIELDS})
    return read_accepted(spark, folder, contracts.CONTRACT_COLUMNS, CONTRACT_SCHEMA)


def segment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of each segment leave within three months, by years under contract."""
    status = contracts.contract_status(inputs.accepted_contracts(spark, data_dir), LAST_EVENT_DAY, LEAVES_BY)
    return contracts.segment_churn(segments.segmentation(spark, data_dir).assignments(), status)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each client under contract leaves within three months; the fitted model is saved."""
    periods = inputs.accepted_contracts(spark, data_dir)
    features = churn.client_features(inputs.accepted_events(spark, data_dir), periods, LAST_EVENT_DAY, LEAVES_BY)
    return churn.churn_scores(features, f"{work_folder(spark, 'churn')}/model")


def erase_former_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events, rejects, subscribers and profiles, delete former clients from them and count what went.

    All tables are rewritten before any first version is removed, so a stop
    midway loses nothing. After it, the folders of the stopped run stay until
    someone deletes them: a job removes only folders that it made itself.
    """
    landed, others, kept = OwnFolder(spark, "landed-events"), OwnFolder(spark, "landed-tables"), work_folder(spark, "stored-tables")
    inputs.validated_events_folder(spark, data_dir, landed.path)
    events = read_accepted(spark, landed.path, ingest.EVENT_COLUMNS, inputs.EVENT_SCHEMA)
    inputs.accepted_clients(spark, data_dir).write.parquet(f"{others.path}/subscribers")
    profiles.active_slots(events).write.parquet(f"{others.path}/profiles")
    stored = {
        "events": events,
        "rejects": read_rejected(spark, landed.path, (*EVENT_FIELDS, "file_name"), EVENT_REJECT_SCHEMA),
        "subscribers": spark.read.parquet(f"{others.path}/subscribers"),
        "profiles": spark.read.parquet(f"{others.path}/profiles"),
    }
    former = erasure.former_clients(inputs.accepted_contracts(spark, data_dir), EXPORT_DAY)
    report = []
    for name, table in stored.items():
        gone = erasure.texts_naming(table, former) if name == "rejects" else former
        erasure.without_clients(table, gone).write.parquet(f"{kept}/{name}")
        before, left = table.count(), spark.read.parquet(f"{kept}/{name}").count()
        report.append((name, before, before - left, left))
    landed.remove()
    others.remove()
    return spark.createDataFrame(report, "table_name string, rows_before long, removed long, rows_left long")


# Reference SQL (DuckDB) stating what each job returns, over the raw tables.

INGEST_CONTRACT_PERIODS_SQL = inputs.ACCEPTED_CONTRACTS_SQL

CONTRACT_STATUS_SQL = f"""
SELECT client_id, date_diff('day', min(start_date), DATE '{LAST_EVENT_DAY}') AS tenure_days,
       bool_and(coalesce(end_date <= DATE '{LEAVES_BY}', false)) AS leaves
FROM ({inputs.ACCEPTED_CONTRACTS_SQL}) AS periods
WHERE start_date <= DATE '{LAST_EVENT_DAY}' AND (end_date IS NULL OR end_date > DATE '{LAST_EVENT_DAY}')
GROUP BY client_id
"""

SEGMENT_CHURN_SQL = f"""
SELECT prediction, tenure_years, count(*) AS clients, count(*) FILTER (WHERE leaves) AS leavers,
       count(*) FILTER (WHERE leaves) / count(*) AS churn
FROM (SELECT DISTINCT client_id, prediction, CAST(tenure_days // 365 AS INTEGER) AS tenure_years, leaves
      FROM ({segments.REPRODUCIBLE_SEGMENTS_SQL}) AS s JOIN ({CONTRACT_STATUS_SQL}) AS c USING (client_id)) AS members
GROUP BY GROUPING SETS ((prediction, tenure_years), (prediction))
"""

ERASE_FORMER_CLIENTS_SQL = f"""
WITH former AS (
  SELECT client_id FROM ({inputs.ACCEPTED_CONTRACTS_SQL}) AS periods WHERE client_id <> ''
  GROUP BY client_id HAVING bool_and(coalesce(end_date <= DATE '{EXPORT_DAY}', false))
), stored AS (
  SELECT 'events' AS table_name, client_id IN (FROM former) AS gone FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS e
  UNION ALL SELECT 'subscribers', client_id IN (FROM former) FROM ({inputs.ACCEPTED_CLIENTS_SQL}) AS c
  UNION ALL SELECT 'profiles', client_id IN (FROM former) FROM ({activity.ACTIVE_SLOTS_SQL}) AS p
  UNION ALL SELECT 'rejects', EXISTS (FROM former WHERE contains(lower(raw_client_id), lower(client_id)))
  FROM (SELECT raw_client_id FROM ({inputs.CLASSIFIED_EVENTS_SQL}) AS a WHERE NOT accepted) AS r
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT coalesce(gone, false)) AS rows_left
FROM stored GROUP BY table_name
"""
