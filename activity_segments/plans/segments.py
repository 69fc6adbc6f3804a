"""Segmentation jobs over a data folder, with deterministic k-means (k = 2, one iteration).

Each job profiles the accepted events once, fits the reproducible model on the
stored patterns, and answers one question from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.operators import evaluation, geo, mixture, release, report
from activity_segments.operators.kmeans import Centres, lloyd, start_centres
from activity_segments.operators.profiles import profiles_of_weeks, slots_by_week, weekly_masks
from activity_segments.operators.segments import Segmentation, k_sweep as sweep, store, stored_profiles
from activity_segments.plans import activity, inputs
from activity_segments.plans import geo as geo_jobs
from activity_segments.plans.activity import WEEK_A, WEEK_B
from activity_segments.sinks.export import export_partitioned
from activity_segments.storage import stash, work_folder

K = 2
ITERATIONS = 1


def stored_profiles_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Profiles and patterns of the accepted events, stored for several passes."""
    return stored_profiles(inputs.accepted_events(spark, data_dir))


def segmentation(spark: SparkSession, data_dir: str, k: int = K, iterations: int = ITERATIONS) -> Segmentation:
    """The deterministic segmentation of a data folder."""
    profiles, patterns = stored_profiles_of(spark, data_dir)
    return Segmentation(profiles, patterns, lloyd(patterns, [start_centres(patterns, k)], iterations)[0])


def weeks_and_centres(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Centres]:
    """Every pair's active slots by week and the centres of the segmentation, from one pass over the events."""
    masks = stash(weekly_masks(inputs.accepted_events(spark, data_dir)), "weeks")
    _, patterns = store(profiles_of_weeks(masks))
    return slots_by_week(masks), lloyd(patterns, [start_centres(patterns, K)], ITERATIONS)[0]


def save_centres(spark: SparkSession, centres: Centres, folder: str) -> str:
    """Write the centre table (k x 168 rows) for later scoring."""
    centres.table(spark).coalesce(1).write.parquet(folder)
    return folder


def load_centres(spark: SparkSession, folder: str) -> Centres:
    return Centres.from_table(spark.read.parquet(folder))


def reproducible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile's segment and squared distance; the final centres are saved beside them."""
    seg = segmentation(spark, data_dir)
    folder = work_folder(spark, "segments")
    save_centres(spark, seg.centres, f"{folder}/centres")
    seg.assignments().select("client_id", "antenna_id", "prediction", "distance").write.parquet(f"{folder}/assignments")
    return spark.read.parquet(f"{folder}/assignments")


def soft_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability with which each profile belongs to each of two segments; the fitted model is saved beside them."""
    seg = segmentation(spark, data_dir)
    model = mixture.fit_mixture(seg.patterns, mixture.mixture_of(seg.patterns, seg.centres))
    model.table(spark).coalesce(1).write.parquet(f"{work_folder(spark, 'soft-segments')}/model")
    return mixture.memberships(seg.profiles, seg.patterns, model)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return evaluation.silhouette(seg.pattern_assignments(), seg.k)


def silhouette_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return evaluation.silhouette_per_cluster(seg.pattern_assignments(), seg.k)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return evaluation.contingency_table(seg.assignments(), seg.k)


def cluster_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return evaluation.cluster_label_map(evaluation.contingency_table(seg.assignments(), seg.k), seg.k)


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    table = evaluation.contingency_table(seg.assignments(), seg.k)
    return evaluation.cluster_purity(table, evaluation.cluster_label_map(table, seg.k))


def rms_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rms_distance(segmentation(spark, data_dir).pattern_assignments())


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compare_centres(spark, segmentation(spark, data_dir).centres, 0, 1, 24)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return evaluation.segment_sizes(seg.assignments(), seg.k)


def centre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.centre_profiles(spark, segmentation(spark, data_dir).centres)


def cluster_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    table = evaluation.centre_profiles(spark, segmentation(spark, data_dir).centres)
    return evaluation.cluster_peak_slots(table, 5)


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and silhouette for k = 2..8 with ten iterations each."""
    _, patterns = stored_profiles_of(spark, data_dir)
    return sweep(patterns, range(2, 9), 10)


def nearest_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return evaluation.nearest_centre_distances(seg.profiles, seg.centres)


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.profile_outliers(segmentation(spark, data_dir).assignments(), 100)


def enrich_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return report.enrich_assignments(seg.assignments(), inputs.accepted_clients(spark, data_dir))


def anonymous_segment_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shares by demographic group, as detailed as anonymity allows."""
    return release.anonymous_segment_release(stash(enrich_assignments(spark, data_dir), "enriched"))


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.segment_demographics(enrich_assignments(spark, data_dir))


def antenna_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    return report.antenna_segment_share(seg.assignments(), seg.k)


def multi_segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.multi_segment_clients(segmentation(spark, data_dir).assignments())


def segment_shift_between_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly, centres = weeks_and_centres(spark, data_dir)
    return report.segment_shift_between_weeks(weekly, centres, WEEK_A, WEEK_B)


def segment_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How (client, antenna) pairs move between segments from one week to the next."""
    return report.segment_transition_matrix(*weeks_and_centres(spark, data_dir))


def city_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each segment's share of a city's profiles changed from the first week to the second."""
    weekly, centres = weeks_and_centres(spark, data_dir)
    pairs = geo.city_antennas(inputs.accepted_antennas(spark, data_dir), inputs.accepted_cities(spark, data_dir))
    return report.city_segment_drift(weekly, centres, pairs, WEEK_A, WEEK_B)


def daily_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's profiles scored against centres saved by the segmentation job and loaded back."""
    events = inputs.accepted_events(spark, data_dir)
    seg = segmentation(spark, data_dir)
    folder = save_centres(spark, seg.centres, work_folder(spark, "centres"))
    return report.daily_segment_counts(events, load_centres(spark, folder))


def segment_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation(spark, data_dir)
    pairs = geo.city_antennas(inputs.accepted_antennas(spark, data_dir), inputs.accepted_cities(spark, data_dir))
    return report.segment_by_city(seg.assignments(), pairs)


def segment_export_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched report in parallel, one folder per segment, and read it back."""
    rows = report.as_report(enrich_assignments(spark, data_dir))
    folder = export_partitioned(rows, work_folder(spark, "segment-export"), "K")
    schema = (
        "clientId string, antennaId string, K int, age int, gender string, nat string, civil string, socioEco string,"
        " segment int"
    )
    # report rows hold no nulls, so an empty field is read back as empty text
    back = spark.read.options(header=True, sep=";", nullValue="\u0000", multiLine=True).schema(schema).csv(folder)
    return back.select(*(F.col(c) for c in report.REPORT_COLUMNS.values()))


# Reference SQL (DuckDB) for k = 2 and one iteration, written from the
# definitions: start centres, one Lloyd step, nearest centre with ties to the
# lower index, exact squared distances from integer slot counts.

def _distances_sql(centres: str, profiles: str = "profiles", keys: tuple[str, ...] = ("client_id", "antenna_id")) -> str:
    """Squared distance of every profile to every centre, exactly: sum over the 168 slots of (x - S/n)^2.

    With S the centre's per-slot member counts and n its size this is
    (m*n^2 - 2*n*dot + sum(S^2)) / n^2, computed on integers and divided once.
    """
    cols = ", ".join(f"p.{k}" for k in keys)
    return f"""
    SELECT {cols}, c.cluster,
           (CAST(len(p.slots) AS BIGINT) * c.n * c.n - 2 * c.n * coalesce(sum(c.s) FILTER (WHERE list_contains(p.slots, c.slot)), 0)
            + max(c.q)) / CAST(c.n * c.n AS DOUBLE) AS d
    FROM {profiles} AS p CROSS JOIN (SELECT *, sum(s * s) OVER (PARTITION BY cluster) AS q FROM {centres}) AS c
    GROUP BY {cols}, c.cluster, c.n, len(p.slots)"""


def _nearest_sql(distances: str) -> str:
    return f"""
    SELECT client_id, antenna_id, CAST(min(cluster) AS INTEGER) AS prediction, arg_min(d, cluster) AS distance
    FROM (SELECT *, min(d) OVER (PARTITION BY client_id, antenna_id) AS dmin FROM {distances}) AS ranked
    WHERE d <= dmin + 1e-9 * abs(dmin)
    GROUP BY client_id, antenna_id"""


SEGMENT_CTES = f"""
profiles AS ({activity.ACTIVE_SLOTS_SQL}),
firsts AS (SELECT slots, min((client_id, antenna_id)) AS first_key FROM profiles GROUP BY slots),
start AS (SELECT CAST(row_number() OVER (ORDER BY first_key) - 1 AS INTEGER) AS cluster, slots FROM firsts QUALIFY cluster < 2),
c0 AS (SELECT s.cluster, CAST(g.range AS INTEGER) AS slot,
              CASE WHEN list_contains(s.slots, CAST(g.range AS INTEGER)) THEN 1 ELSE 0 END AS s, 1 AS n
       FROM start AS s CROSS JOIN range(168) AS g),
d0 AS ({_distances_sql("c0")}),
a0 AS ({_nearest_sql("d0")}),
m1 AS (SELECT prediction AS cluster, count(*) AS n FROM a0 GROUP BY prediction),
s1 AS (SELECT a.prediction AS cluster, x.slot, count(*) AS hits
       FROM a0 AS a JOIN (SELECT client_id, antenna_id, unnest(slots) AS slot FROM profiles) AS x
       USING (client_id, antenna_id) GROUP BY a.prediction, x.slot),
centres AS (SELECT c.cluster, c.slot,
                   CASE WHEN m.n IS NULL THEN c.s ELSE coalesce(x.hits, 0) END AS s,
                   coalesce(m.n, c.n) AS n,
                   CASE WHEN m.n IS NULL THEN c.s / c.n ELSE coalesce(x.hits, 0) / m.n END AS value,
                   coalesce(m.n, 0) AS members
            FROM c0 AS c LEFT JOIN m1 AS m ON m.cluster = c.cluster
            LEFT JOIN s1 AS x ON x.cluster = c.cluster AND x.slot = c.slot),
d1 AS ({_distances_sql("centres")}),
assigned AS ({_nearest_sql("d1")}),
members AS (SELECT a.*, p.slots, len(p.slots) AS active FROM assigned AS a JOIN profiles AS p USING (client_id, antenna_id))
"""
"""Profiles, the two start centres, one Lloyd step, final ``centres`` and final ``assigned`` profiles."""

REPRODUCIBLE_SEGMENTS_SQL = f"WITH {SEGMENT_CTES} SELECT client_id, antenna_id, prediction, distance FROM assigned"

_SILHOUETTE_CTES = f"""{SEGMENT_CTES},
sizes AS (SELECT prediction AS cluster, count(*) AS n, sum(active) AS total_active FROM members GROUP BY prediction),
slot_hits AS (SELECT prediction AS cluster, slot, count(*) AS hits
              FROM (SELECT prediction, unnest(slots) AS slot FROM members) AS x GROUP BY prediction, slot),
dots AS (SELECT m.client_id, m.antenna_id, z.cluster, coalesce(sum(h.hits), 0) AS dot
         FROM members AS m CROSS JOIN sizes AS z
         LEFT JOIN (SELECT client_id, antenna_id, unnest(slots) AS slot FROM members) AS e
           ON e.client_id = m.client_id AND e.antenna_id = m.antenna_id
         LEFT JOIN slot_hits AS h ON h.cluster = z.cluster AND h.slot = e.slot
         GROUP BY m.client_id, m.antenna_id, z.cluster),
spread AS (SELECT m.client_id, m.antenna_id, m.prediction, z.cluster, z.n,
                  z.n * m.active + z.total_active - 2 * d.dot AS total
           FROM members AS m JOIN dots AS d USING (client_id, antenna_id) JOIN sizes AS z ON z.cluster = d.cluster),
ab AS (SELECT client_id, antenna_id, prediction,
              max(n) FILTER (WHERE cluster = prediction) AS own_n,
              max(total / (n - 1)) FILTER (WHERE cluster = prediction AND n > 1) AS a,
              min(total / n) FILTER (WHERE cluster <> prediction) AS b
       FROM spread GROUP BY client_id, antenna_id, prediction),
scores AS (SELECT *, CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL
                          WHEN own_n = 1 OR a = b THEN 0.0
                          ELSE (b - a) / greatest(a, b) END AS s
           FROM ab)
"""

SILHOUETTE_SQL = f"WITH {_SILHOUETTE_CTES} SELECT avg(s) AS silhouette, count(*) AS profiles FROM scores"

SILHOUETTE_PER_CLUSTER_SQL = f"""WITH {_SILHOUETTE_CTES}
SELECT prediction, count(*) AS members, avg(s) AS silhouette FROM scores GROUP BY prediction
"""

_CONTINGENCY_CTES = f"""{SEGMENT_CTES},
contingency AS (
  SELECT CAST(k.range AS INTEGER) AS prediction, l.label,
         (SELECT count(*) FROM members AS m WHERE m.prediction = k.range AND m.antenna_id = l.label) AS profiles
  FROM range(2) AS k CROSS JOIN (SELECT DISTINCT antenna_id AS label FROM members) AS l),
claims AS (SELECT * FROM contingency QUALIFY row_number() OVER (PARTITION BY prediction ORDER BY profiles DESC, label) = 1),
kept AS (SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY label ORDER BY profiles DESC, prediction) = 1),
label_map AS (SELECT CAST(k.range AS INTEGER) AS prediction, kept.label, coalesce(kept.profiles, 0) AS profiles
              FROM range(2) AS k LEFT JOIN kept ON kept.prediction = k.range)
"""

CONTINGENCY_TABLE_SQL = f"WITH {_CONTINGENCY_CTES} SELECT prediction, label, profiles FROM contingency"

CLUSTER_LABEL_MAP_SQL = f"WITH {_CONTINGENCY_CTES} SELECT prediction, label, profiles FROM label_map"

CLUSTER_PURITY_SQL = f"""WITH {_CONTINGENCY_CTES}
SELECT CASE WHEN n > 0 THEN top / n END AS purity, CASE WHEN n > 0 THEN kept / n END AS matched_purity, n AS profiles
FROM (SELECT (SELECT sum(profiles) FROM contingency) AS n,
             (SELECT sum(t) FROM (SELECT max(profiles) AS t FROM contingency GROUP BY prediction) AS x) AS top,
             (SELECT sum(profiles) FROM label_map) AS kept) AS totals
"""

RMS_DISTANCE_SQL = f"""WITH {SEGMENT_CTES}
SELECT coalesce(sum(distance), 0.0) AS cost, sqrt(sum(distance) / count(*)) AS rms, count(*) AS profiles FROM assigned
"""

COMPARE_PROFILES_SQL = f"""WITH {SEGMENT_CTES}
SELECT a.slot, CAST(a.slot // 24 AS INTEGER) AS block, CAST(a.slot % 24 AS INTEGER) AS "offset",
       a.value AS a, b.value AS b, a.value - b.value AS diff
FROM centres AS a JOIN centres AS b ON a.slot = b.slot AND a.cluster = 0 AND b.cluster = 1
"""

SEGMENT_SIZES_SQL = f"""WITH {SEGMENT_CTES}
SELECT CAST(k.range AS INTEGER) AS prediction, count(m.client_id) AS profiles, count(DISTINCT m.client_id) AS clients,
       count(DISTINCT m.antenna_id) AS antennas, avg(m.active) AS mean_active
FROM range(2) AS k LEFT JOIN members AS m ON m.prediction = k.range
GROUP BY k.range
"""

CENTRE_PROFILES_SQL = f"WITH {SEGMENT_CTES} SELECT cluster, slot, value, members FROM centres"

CLUSTER_PEAK_SLOTS_SQL = f"""WITH {SEGMENT_CTES}
SELECT cluster, CAST(rank AS INTEGER) AS rank, slot, CAST(slot // 24 + 1 AS INTEGER) AS day,
       CAST(slot % 24 AS INTEGER) AS hour, value
FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY value DESC, slot) AS rank FROM centres) AS r
WHERE rank <= 5
"""

NEAREST_CENTRE_DISTANCES_SQL = f"""WITH {SEGMENT_CTES}
SELECT d.client_id, d.antenna_id, d.cluster, d.d AS distance, d.cluster = a.prediction AS nearest
FROM d1 AS d JOIN assigned AS a USING (client_id, antenna_id)
"""

PROFILE_OUTLIERS_SQL = f"""WITH {SEGMENT_CTES}
SELECT CAST(rank AS INTEGER) AS rank, client_id, antenna_id, prediction, distance, CAST(active AS INTEGER) AS active
FROM (SELECT *, row_number() OVER (ORDER BY distance DESC, client_id, antenna_id) AS rank FROM members) AS r
WHERE rank <= 100
"""

ENRICH_ASSIGNMENTS_SQL = f"""WITH {SEGMENT_CTES}
SELECT a.client_id, a.antenna_id, a.prediction, c.age, c.gender, c.nationality, c.civil_status, c.socioeconomic_level
FROM assigned AS a JOIN ({inputs.ACCEPTED_CLIENTS_SQL}) AS c USING (client_id)
"""

SEGMENT_DEMOGRAPHICS_SQL = f"""
SELECT prediction, gender, socioeconomic_level, count(*) AS rows, count(DISTINCT client_id) AS clients,
       avg(age) AS mean_age
FROM ({ENRICH_ASSIGNMENTS_SQL}) AS enriched GROUP BY 1, 2, 3
"""

ANTENNA_SEGMENT_SHARE_SQL = f"""WITH {SEGMENT_CTES}
SELECT l.antenna_id, CAST(k.range AS INTEGER) AS prediction,
       count(*) FILTER (WHERE m.prediction = k.range) AS profiles,
       count(*) FILTER (WHERE m.prediction = k.range) / count(*) AS share
FROM (SELECT DISTINCT antenna_id FROM members) AS l CROSS JOIN range(2) AS k
JOIN members AS m ON m.antenna_id = l.antenna_id
GROUP BY l.antenna_id, k.range
"""

MULTI_SEGMENT_CLIENTS_SQL = f"""WITH {SEGMENT_CTES}
SELECT client_id, count(*) AS pairs, count(DISTINCT prediction) AS segments,
       list_sort(list_distinct(list(prediction))) AS segment_list
FROM assigned GROUP BY client_id HAVING count(DISTINCT prediction) >= 2
"""


def _scored_sql(profile_sql: str, keys: str) -> str:
    """Assign profiles (``keys`` plus ``slots``) to the final centres."""
    distances = _distances_sql("centres", f"({profile_sql})", tuple(keys.split(", ")))
    return f"""
    SELECT {keys}, CAST(min(cluster) AS INTEGER) AS prediction
    FROM (SELECT *, min(d) OVER (PARTITION BY {keys}) AS dmin FROM ({distances}) AS dd) AS ranked
    WHERE d <= dmin + 1e-9 * abs(dmin)
    GROUP BY {keys}"""


SEGMENT_SHIFT_BETWEEN_WEEKS_SQL = f"""WITH {SEGMENT_CTES},
weekly AS ({activity.WEEKLY_ACTIVE_SLOTS_SQL}),
wa AS ({_scored_sql("SELECT client_id, antenna_id, slots FROM weekly WHERE week_start = DATE '2026-03-16'", "client_id, antenna_id")}),
wb AS ({_scored_sql("SELECT client_id, antenna_id, slots FROM weekly WHERE week_start = DATE '2026-03-23'", "client_id, antenna_id")})
SELECT client_id, antenna_id, wa.prediction AS prediction_a, wb.prediction AS prediction_b,
       wa.prediction <> wb.prediction AS changed
FROM wa JOIN wb USING (client_id, antenna_id)
"""

_WEEKLY_SCORED = f"""weekly AS ({activity.WEEKLY_ACTIVE_SLOTS_SQL}),
scored AS ({_scored_sql("SELECT client_id, antenna_id, week_start, slots FROM weekly", "client_id, antenna_id, week_start")})"""

SEGMENT_TRANSITION_MATRIX_SQL = f"""WITH {SEGMENT_CTES}, {_WEEKLY_SCORED},
moves AS (SELECT a.week_start, a.prediction AS x, b.prediction AS y
          FROM scored AS a JOIN scored AS b USING (client_id, antenna_id) WHERE CAST(b.week_start AS DATE) = CAST(a.week_start AS DATE) + 7)
SELECT w.week_start, CAST(f.range AS INTEGER) AS from_segment, CAST(t.range AS INTEGER) AS to_segment, count(m.x) AS pairs
FROM (SELECT DISTINCT week_start FROM moves) AS w CROSS JOIN range(2) AS f CROSS JOIN range(2) AS t
LEFT JOIN moves AS m ON m.week_start = w.week_start AND m.x = f.range AND m.y = t.range
GROUP BY 1, 2, 3
"""

CITY_SEGMENT_DRIFT_SQL = f"""WITH {SEGMENT_CTES}, {_WEEKLY_SCORED},
placed AS (SELECT DISTINCT antenna_id, city_name FROM ({geo_jobs.ANTENNAS_IN_CITIES_SQL}) AS x),
shares AS (
  SELECT city_name, CAST(k.range AS INTEGER) AS prediction,
         avg(CAST(prediction = k.range AS INTEGER)) FILTER (WHERE week_start = DATE '2026-03-16') AS share_a,
         avg(CAST(prediction = k.range AS INTEGER)) FILTER (WHERE week_start = DATE '2026-03-23') AS share_b
  FROM scored JOIN placed USING (antenna_id) CROSS JOIN range(2) AS k
  WHERE week_start IN (DATE '2026-03-16', DATE '2026-03-23')
  GROUP BY city_name, k.range)
SELECT *, share_b - share_a AS change FROM shares
"""

DAILY_SEGMENT_COUNTS_SQL = f"""WITH {SEGMENT_CTES},
daily AS (SELECT client_id, antenna_id, CAST(ts AS DATE) AS day,
                 list_distinct(list(CAST(24 * (isodow(ts) - 1) + hour(ts) AS INTEGER))) AS slots
          FROM ({inputs.ACCEPTED_EVENTS_SQL}) AS e GROUP BY 1, 2, 3),
scored AS ({_scored_sql("SELECT client_id, antenna_id, day, slots FROM daily", "client_id, antenna_id, day")})
SELECT d.day, CAST(k.range AS INTEGER) AS prediction, count(s.client_id) AS profiles
FROM (SELECT DISTINCT day FROM daily) AS d CROSS JOIN range(2) AS k
LEFT JOIN scored AS s ON s.day = d.day AND s.prediction = k.range
GROUP BY d.day, k.range
"""

SEGMENT_BY_CITY_SQL = f"""WITH {SEGMENT_CTES}
SELECT p.city_name, a.prediction, count(*) AS profiles, count(DISTINCT a.client_id) AS clients
FROM assigned AS a
JOIN (SELECT DISTINCT antenna_id, city_name FROM ({geo_jobs.ANTENNAS_IN_CITIES_SQL}) AS placed) AS p USING (antenna_id)
GROUP BY 1, 2
"""

SEGMENT_EXPORT_PARTITIONED_SQL = f"""
SELECT client_id AS "clientId", antenna_id AS "antennaId", prediction AS "K", age, gender,
       nationality AS nat, civil_status AS civil, socioeconomic_level AS "socioEco"
FROM ({ENRICH_ASSIGNMENTS_SQL}) AS enriched
"""

STREAMING_SEGMENT_SCORING_SQL = f"WITH {SEGMENT_CTES} SELECT client_id, antenna_id, slots, prediction FROM members"

_GROUPS = release.GROUP_COLUMNS
_MASKED = ", ".join(f"CASE WHEN (mask >> {len(_GROUPS) - 1 - i}) & 1 = 1 THEN {c} END AS {c}" for i, c in enumerate(_GROUPS))

ANONYMOUS_SEGMENT_RELEASE_SQL = f"""
WITH enriched AS MATERIALIZED (SELECT * REPLACE (CAST(floor(age / 10) * 10 AS INTEGER) AS age) FROM ({ENRICH_ASSIGNMENTS_SQL}) AS e),
masked AS (SELECT mask, client_id, antenna_id, prediction, {_MASKED} FROM enriched, (SELECT range AS mask FROM range({2 ** len(_GROUPS)})) AS masks),
grouped AS (
  SELECT mask, {", ".join(_GROUPS)}, list(DISTINCT client_id) AS members, count(DISTINCT client_id) AS clients,
         count(DISTINCT (client_id, antenna_id)) AS profiles,
         count(DISTINCT (client_id, antenna_id)) FILTER (WHERE prediction = 1) / count(DISTINCT (client_id, antenna_id)) AS share_1
  FROM masked GROUP BY ALL
), withheld AS (
  SELECT mask, count(DISTINCT member) AS n
  FROM (SELECT mask, unnest(CASE WHEN clients < {release.LEAST_CLIENTS} THEN members ELSE [NULL] END) AS member FROM grouped) AS small GROUP BY mask
), chosen AS (
  SELECT mask FROM withheld WHERE 100 * n <= {release.MOST_WITHHELD_PERCENT} * (SELECT count(DISTINCT client_id) FROM enriched)
  ORDER BY bit_count(mask) DESC, n, mask DESC LIMIT 1
)
SELECT {", ".join(_GROUPS)}, clients, profiles, share_1 FROM grouped WHERE clients >= {release.LEAST_CLIENTS} AND mask = (SELECT mask FROM chosen)
"""
