"""Jobs about the antenna network over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_segments.operators import activity, network, sectors
from activity_segments.plans import inputs
from activity_segments.sinks.quarantine import read_accepted, write_validated
from activity_segments.sources.tables import COUNTER_FIELDS
from activity_segments.storage import work_folder


def antenna_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the clients' movement leads to each antenna."""
    return network.antenna_importance(activity.antenna_movements(inputs.accepted_events(spark, data_dir)))


def reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients of each antenna in every period, from daily summaries stored by day."""
    folder = work_folder(spark, "daily-reach")
    network.daily_reach(inputs.accepted_events(spark, data_dir)).write.partitionBy("day").parquet(folder)
    return network.reach_by_period(spark.read.schema("antenna_id string, sketch binary, day date").parquet(folder))


def sector_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each antenna site by direction; unusable counter rows go to a quarantine with a reason."""
    folder = work_folder(spark, "sector-counters")
    classified = sectors.classify_counters(inputs.raw_counters(spark, data_dir))
    write_validated(classified, folder, sectors.COUNTER_COLUMNS, {f: f"raw_{f}" for f in COUNTER_FIELDS})
    schema = "antenna_id string, azimuth int, day date, hour int, connections long"
    return sectors.sector_traffic(inputs.accepted_events(spark, data_dir), read_accepted(spark, folder, sectors.COUNTER_COLUMNS, schema))


# Reference SQL (DuckDB) stating what the job returns, over the raw tables.

SECTOR_TRAFFIC_SQL = f"""
WITH trimmed AS (
  SELECT antenna_id, trim(azimuth) AS a, trim(hour) AS h, trim(connections) AS c FROM sector_counters
), counts AS (
  SELECT antenna_id, CAST(a AS INTEGER) % 360 AS azimuth, strptime(h, '%d/%m/%Y-%H') AS hour_start, max(CAST(c AS BIGINT)) AS n
  FROM (SELECT * FROM trimmed WHERE regexp_full_match(a, '[0-9]+') AND regexp_full_match(c, '[0-9]+')
                                    AND regexp_full_match(h, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}-[0-9]{{2}}')) AS usable
  WHERE CAST(a AS INTEGER) <= 360 AND try_strptime(h, '%d/%m/%Y-%H') IS NOT NULL
  GROUP BY ALL
), hours AS (
  SELECT antenna_id, date_trunc('hour', ts) AS hour_start, count(*) AS events FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS e GROUP BY ALL
), sites AS (SELECT antenna_id, azimuth, sum(n) AS usual FROM counts GROUP BY ALL),
weighted AS (
  SELECT h.antenna_id, s.azimuth, h.hour_start, h.events, coalesce(c.n, 0) AS own, coalesce(s.usual, 0) AS usual,
         sum(coalesce(c.n, 0)) OVER w AS owns, sum(coalesce(s.usual, 0)) OVER w AS usuals
  FROM hours AS h LEFT JOIN sites AS s USING (antenna_id)
  LEFT JOIN counts AS c ON c.antenna_id = h.antenna_id AND c.azimuth = s.azimuth AND c.hour_start = h.hour_start
  WINDOW w AS (PARTITION BY h.antenna_id, h.hour_start)
), parts AS (
  SELECT antenna_id, azimuth, CASE WHEN owns > 0 THEN events * own / owns WHEN usuals > 0 THEN events * usual / usuals ELSE 0 END AS part
  FROM weighted WHERE azimuth IS NOT NULL
  UNION ALL
  SELECT antenna_id, NULL, any_value(events) FROM weighted WHERE owns = 0 AND usuals = 0 GROUP BY antenna_id, hour_start
)
SELECT antenna_id, azimuth, CAST(sum(part) AS DOUBLE) AS events, sum(part) / any_value(total) AS share
FROM parts JOIN (SELECT antenna_id, sum(events) AS total FROM hours GROUP BY 1) AS totals USING (antenna_id)
GROUP BY antenna_id, azimuth
"""
