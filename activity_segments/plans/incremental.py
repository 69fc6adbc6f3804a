"""Incremental loads that survive stops and restarts.

``load_all_pending_files`` appends newly delivered event files to a validated
event table, each file exactly once. A run takes the files not yet in the load
ledger, validates them, writes accepted rows and their quarantine under a new
load id, and only then records the files in the ledger.
``load_new_event_files`` does so for a limited number of files, oldest first. Readers see the loads the ledger names, so a run stopped before its
ledger entry leaves nothing visible and the next run loads those files again.

``merge_daily_profiles`` keeps a profile table current. A merge writes the slot
sets of the files not merged yet, one partition per delivery date, and then records
those files in a ledger; what is stored already isn't written again. So a file
that arrives after others of its date is merged too. Reading takes the union of a
pair's sets over all merges. A union counts repeats once, so re-running a date
changes nothing. ``compact_profiles`` replaces many merges by one table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.functions.dates import file_date, hour_of_week
from activity_segments.functions.slots import mask_slots, merge_mask_aggs, slot_mask_aggs
from activity_segments.operators import ingest
from activity_segments.operators.profiles import PAIR
from activity_segments.plans import inputs
from activity_segments.sinks.quarantine import write_validated
from activity_segments.sources.tables import EVENT_FIELDS, path_exists
from activity_segments.storage import work_folder

EVENT_SCHEMA = "client_id string, date string, antenna_id string, ts timestamp_ntz, file_name string"
LEDGER = "ledger"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Ledger rows (file_name, load_id) of committed loads."""
    path = f"{target}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_name string, load_id string")
    return spark.read.option("recursiveFileLookup", True).parquet(path).select("file_name", "load_id")


def pending_files(raw: DataFrame, target: str, limit: int | None = None) -> list[str]:
    """The next delivered file names not yet loaded, by delivery date and then name.

    Only the names of the next ``limit`` files reach the Spark driver.
    """
    done = loaded_files(raw.sparkSession, target)
    files = raw.select("file_name").distinct().join(done, "file_name", "left_anti")
    ordered = files.orderBy(file_date("file_name").asc_nulls_last(), F.col("file_name"))
    if limit is not None:
        ordered = ordered.limit(limit)
    return [r["file_name"] for r in ordered.collect()]


def _load(raw: DataFrame, target: str, load_id: str) -> str:
    """Validate ``raw`` into the folder of a load; readers don't see it before the ledger names it."""
    raw_cols = {f: f"raw_{f}" for f in EVENT_FIELDS} | {"file_name": "file_name"}
    return write_validated(ingest.classify_events(raw), f"{target}/loads/{load_id}", ingest.EVENT_COLUMNS, raw_cols)


def load_new_event_files(raw: DataFrame, target: str, max_files: int) -> list[str]:
    """One run of bounded size: validate and append the next ``max_files`` pending files; returns them."""
    spark = raw.sparkSession
    batch = pending_files(raw, target, max_files)
    if not batch:
        return []
    load_id = uuid.uuid4().hex
    _load(raw.where(F.col("file_name").isin(batch)), target, load_id)
    entries = [(name, load_id, dt.datetime.now(dt.timezone.utc).isoformat()) for name in batch]
    ledger = spark.createDataFrame(entries, "file_name string, load_id string, loaded_at string")
    ledger.coalesce(1).write.parquet(f"{target}/{LEDGER}/{load_id}")
    return batch


def load_all_pending_files(raw: DataFrame, target: str) -> None:
    """Validate and append every pending file in one pass that reads each of them once.

    The ledger entries come from the rows that were written, so a file that
    arrives meanwhile is loaded by the next run, and no list of files passes
    through the Spark driver.
    """
    spark = raw.sparkSession
    if path_exists(spark, f"{target}/{LEDGER}"):
        raw = raw.join(loaded_files(spark, target).select("file_name").distinct(), "file_name", "left_anti")
    load_id = uuid.uuid4().hex
    rows = spark.read.schema("t_file_name string, r_file_name string").parquet(_load(raw, target, load_id))
    files = rows.select(F.coalesce("t_file_name", "r_file_name").alias("file_name")).distinct()
    entries = files.select("file_name", F.lit(load_id).alias("load_id"), F.current_timestamp().cast("string").alias("loaded_at"))
    entries.write.parquet(f"{target}/{LEDGER}/{load_id}")


def read_loaded_events(spark: SparkSession, target: str) -> DataFrame:
    """The validated event table: accepted rows of every committed load."""
    ids = [r["load_id"] for r in loaded_files(spark, target).select("load_id").distinct().collect()]
    paths = [f"{target}/loads/{i}/outcome=accepted" for i in ids]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.parquet(*paths).select(*(F.col(f"t_{c}").alias(c) for c in ingest.EVENT_COLUMNS))


def incremental_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered event file that is not loaded yet; returns the event table."""
    target = work_folder(spark, "event-table")
    load_all_pending_files(inputs.raw_events(spark, data_dir), target)
    return read_loaded_events(spark, target)


PROFILE_SCHEMA = "client_id string, antenna_id string, file_name string, w0 bigint, w1 bigint, w2 bigint, last_file_date date"
MERGES = "file_name string, file_date date, folder string, replaced array<string>"


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """Ledger of committed merges: file_name, file_date and the folder that holds its slots.

    A row without a file names the folder of a compacted table and the folders that it has ``replaced``.
    """
    path = f"{table}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MERGES)
    return spark.read.schema(MERGES).option("recursiveFileLookup", True).parquet(path)


def _merge(events: DataFrame, table: str) -> list[dt.date]:
    """Add the slot sets of ``events`` per pair and file, then record the files; returns their dates."""
    spark, folder = events.sparkSession, uuid.uuid4().hex
    daily = (
        events.select(*PAIR, "file_name", hour_of_week("ts").alias("slot"), file_date("file_name").alias("last_file_date"))
        .where("last_file_date is not null")
        .groupBy(*PAIR, "file_name", "last_file_date")
        .agg(*slot_mask_aggs("slot"))
    )
    daily.write.partitionBy("last_file_date").parquet(f"{table}/{folder}")
    added = spark.read.schema(PROFILE_SCHEMA).parquet(f"{table}/{folder}")
    files = added.select("file_name", F.col("last_file_date").alias("file_date")).distinct()
    entries = files.withColumns({"folder": F.lit(folder), "replaced": F.array().cast("array<string>")})
    entries.coalesce(1).write.parquet(f"{table}/{LEDGER}/{folder}")
    merged = spark.read.schema(MERGES).parquet(f"{table}/{LEDGER}/{folder}")
    return sorted(r["file_date"] for r in merged.select("file_date").distinct().collect())


def merge_day(events: DataFrame, table: str, day: dt.date) -> None:
    """Merge the accepted events delivered on ``day``; merging a day again changes nothing."""
    _merge(events.where(file_date("file_name") == F.lit(day)), table)


def merge_pending_days(events: DataFrame, table: str) -> list[dt.date]:
    """Merge every file that isn't merged yet in one pass over their events; returns their delivery dates."""
    if path_exists(events.sparkSession, f"{table}/{LEDGER}"):
        done = merged_files(events.sparkSession, table).where("file_name is not null").select("file_name").distinct()
        events = events.join(done, "file_name", "left_anti")
    return _merge(events, table)


def _current_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that no compacted table has replaced."""
    merges = merged_files(spark, table)
    replaced = merges.select(F.explode("replaced").alias("folder"))
    return sorted(r["folder"] for r in merges.select("folder").distinct().join(replaced, "folder", "left_anti").collect())


def _merged_masks(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    parts = [spark.read.schema(PROFILE_SCHEMA).parquet(f"{table}/{folder}") for folder in folders]
    days = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], PROFILE_SCHEMA))
    return days.groupBy(*PAIR).agg(*merge_mask_aggs(), F.max("last_file_date").alias("last_file_date"))


def read_merged_profiles(spark: SparkSession, table: str) -> DataFrame:
    """One row per pair: the union of its slots over all merges, and its last delivery date."""
    return _merged_masks(spark, table, _current_folders(spark, table)).select(*PAIR, mask_slots().alias("slots"), "last_file_date")


def compact_profiles(spark: SparkSession, table: str) -> None:
    """Write the profiles of all merges as one table, which readers use from then on instead of them.

    The replaced folders stay for readers that are still at work; they can be archived later.
    """
    folders, folder = _current_folders(spark, table), uuid.uuid4().hex
    if len(folders) < 2:
        return
    _merged_masks(spark, table, folders).write.partitionBy("last_file_date").parquet(f"{table}/{folder}")
    spark.createDataFrame([(None, None, folder, folders)], MERGES).coalesce(1).write.parquet(f"{table}/{LEDGER}/{folder}")


def merge_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a profile table up to date with every delivery date; returns the table."""
    table = work_folder(spark, "daily-profiles")
    merge_pending_days(inputs.accepted_events(spark, data_dir), table)
    return read_merged_profiles(spark, table)


# Reference SQL (DuckDB): after every delivery date is merged, one row per pair.

MERGE_DAILY_PROFILES_SQL = f"""
SELECT client_id, antenna_id, list_sort(list_distinct(list(CAST(24 * (isodow(ts) - 1) + hour(ts) AS INTEGER)))) AS slots,
       max(CAST(strptime(regexp_extract(file_name, '([0-9]{{2}}_[0-9]{{2}}_[0-9]{{4}})\\.[A-Za-z]+$', 1), '%d_%m_%Y') AS DATE))
         AS last_file_date
FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS events
GROUP BY client_id, antenna_id
"""
