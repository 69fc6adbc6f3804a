"""Streaming and export jobs over a data folder.

The event table is read as a stream of files with the fixed text schema and
processed with an available-now trigger: everything delivered so far is
processed, progress is checkpointed, and the job stops. Running it again later
picks up only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_segments.operators import ingest, report
from activity_segments.plans import inputs
from activity_segments.plans.model import read_report
from activity_segments.plans.segments import load_centres, save_centres, segmentation
from activity_segments.sinks.export import export_report, export_text_lines as write_text_lines, text_lines
from activity_segments.sources.tables import CLIENT_FIELDS, EVENT_FIELDS, is_folder, read_delimited_files
from activity_segments.storage import work_folder
from activity_segments.streaming import jobs


def event_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table as a stream, whether it is one file or a folder of files."""
    table = inputs.table_path(data_dir, inputs.EVENTS)
    if is_folder(spark, table):
        return jobs.event_stream(spark, table)
    folder, _, name = table.rpartition("/")
    return jobs.event_stream(spark, folder, name)


def streaming_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event stream into accepted and quarantined file sinks; returns the accepted events."""
    folder = work_folder(spark, "event-stream")
    jobs.run_validation(event_table_stream(spark, data_dir), f"{folder}/accepted", f"{folder}/rejected", f"{folder}/checkpoints")
    return spark.read.parquet(f"{folder}/accepted")


def streaming_profile_update(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "profile-stream")
    jobs.run_profile_updates(event_table_stream(spark, data_dir), f"{folder}/profiles", f"{folder}/checkpoint")
    return jobs.read_profiles(spark, f"{folder}/profiles")


def streaming_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the event stream against centres saved beforehand by the reproducible segmentation."""
    folder = work_folder(spark, "scoring-stream")
    seg = segmentation(spark, data_dir)
    centres = load_centres(spark, save_centres(spark, seg.centres, f"{folder}/centres"))
    jobs.run_segment_scoring(event_table_stream(spark, data_dir), centres, f"{folder}/scores", f"{folder}/checkpoint")
    return jobs.read_scores(spark, f"{folder}/scores")


def streaming_antenna_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly antenna load from the stream: hours emitted once final, then the hours still open at the end.

    When the input is complete, hours the watermark has not yet passed are
    still held as state; they are computed from the validated events in one
    batch pass and added to the sink, excluding any hour already emitted.
    """
    folder = work_folder(spark, "antenna-load-stream")
    sink = f"{folder}/hours"
    jobs.run_hourly_antenna_load(event_table_stream(spark, data_dir), sink, f"{folder}/checkpoint")
    standing, others = jobs.closing_hours(inputs.accepted_events(spark, data_dir), spark.read.parquet(sink))
    others.write.parquet(f"{folder}/closing")
    return standing.unionByName(spark.read.parquet(f"{folder}/closing"))


def export_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted events as CSV text (header line first) and return the lines."""
    events = inputs.accepted_events(spark, data_dir).select("client_id", "date", "antenna_id")
    write_text_lines(events, work_folder(spark, "event-text"))
    return text_lines(events)


def live_report(spark: SparkSession, event_folder: str, client_folder: str, centres_folder: str, state_folder: str) -> DataFrame:
    """Bring the segmentation report up to date with the ';' event files delivered so far; returns its rows as written.

    Each call reads only the event files that arrived since the last one, even
    if that was stopped, and quarantines their rejected lines under
    ``state_folder/rejected``. Profiles keep the nearest of the saved centres.
    Subscribers are read anew, and the report is written as one ';' file with a
    header in a fresh folder under ``state_folder/reports``.
    """
    arriving = lambda: read_delimited_files(spark, event_folder, EVENT_FIELDS, stream=True)
    jobs.run_rejects(arriving(), f"{state_folder}/rejected", f"{state_folder}/checkpoints/rejected")
    jobs.run_segment_scoring(arriving(), load_centres(spark, centres_folder), f"{state_folder}/scores", f"{state_folder}/checkpoints/scores")
    clients = ingest.ingest_clients(read_delimited_files(spark, client_folder, CLIENT_FIELDS))
    rows = report.as_report(report.enrich_assignments(jobs.read_scores(spark, f"{state_folder}/scores"), clients))
    return read_report(spark, export_report(rows, f"{state_folder}/reports"))


# Reference SQL (DuckDB) stating what each job returns, over the raw tables.

_EVENTS = f"({inputs.ACCEPTED_EVENTS_SQL}) AS events"
_FILE_DATE = r"CAST(strptime(regexp_extract(file_name, '([0-9]{2}_[0-9]{2}_[0-9]{4})\.[A-Za-z]+$', 1), '%d_%m_%Y') AS DATE)"


def _csv(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(coalesce({col}, ''), '[,\"\\r\\n]') "
        f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE coalesce({col}, '') END"
    )


EXPORT_TEXT_LINES_SQL = f"""
SELECT true AS is_header, 'client_id,date,antenna_id' AS line
UNION ALL
SELECT false AS is_header, {_csv("client_id")} || ',' || {_csv("date")} || ',' || {_csv("antenna_id")} AS line
FROM {_EVENTS}
"""

STREAMING_ANTENNA_SLOT_COUNTS_SQL = f"""
SELECT antenna_id, date_trunc('hour', ts) AS window_start, count(*) AS events, count(DISTINCT client_id) AS clients
FROM {_EVENTS}
WHERE CAST(ts AS DATE) >= {_FILE_DATE} - INTERVAL 1 DAY
GROUP BY 1, 2
"""
