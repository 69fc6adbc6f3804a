"""Segments joined with demographics, antennas, cities, weeks and days.

Assignments (one row per profile with ``prediction``) are joined on keys only
after being reduced: the demographic join is a plain equi-join left to Spark
(AQE picks broadcast or sort-merge from runtime sizes and splits skewed
partitions), while small dimension lookups are broadcast only behind a size
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_segments.functions.dates import hour_of_week
from activity_segments.functions.slots import WORDS, mask_active, mask_slots, slot_mask_aggs
from activity_segments.operators.kmeans import Centres, assign
from activity_segments.operators.profiles import PAIR, slots_of_weeks

REPORT_COLUMNS = {
    "client_id": "clientId",
    "antenna_id": "antennaId",
    "prediction": "K",
    "age": "age",
    "gender": "gender",
    "nationality": "nat",
    "civil_status": "civil",
    "socioeconomic_level": "socioEco",
}
"""Report column names of the exported file format, keyed by the names used here."""

ENRICHED_COLUMNS = (
    "client_id", "antenna_id", "prediction", "age", "gender", "nationality", "civil_status", "socioeconomic_level",
)


def enrich_assignments(assignments: DataFrame, clients: DataFrame) -> DataFrame:
    """Inner join of assignments to subscriber rows on client_id; the feature vector is not carried.

    Assignments without a subscriber vanish; repeated subscriber rows repeat
    the assignment.
    """
    left = assignments.select("client_id", "antenna_id", "prediction")
    return left.join(clients, "client_id", "inner").select(*ENRICHED_COLUMNS)


def as_report(enriched: DataFrame) -> DataFrame:
    """Rename enriched rows to the report file's columns."""
    return enriched.select(*(F.col(src).alias(dst) for src, dst in REPORT_COLUMNS.items()))


def segment_demographics(enriched: DataFrame) -> DataFrame:
    """Per (segment, gender, socioeconomic level): rows, distinct clients and mean age."""
    return enriched.groupBy("prediction", "gender", "socioeconomic_level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("client_id").alias("clients"), F.avg("age").alias("mean_age")
    )


def antenna_segment_share(assignments: DataFrame, k: int) -> DataFrame:
    """Per antenna and cluster 0..k-1 (zero-filled): profiles and share of the antenna's profiles."""
    per = assignments.groupBy("antenna_id").agg(
        *(F.count_if(F.col("prediction") == c).alias(f"c{c}") for c in range(k)),
        F.count(F.lit(1)).alias("total"),
    )
    counts = F.array(*(F.struct(F.lit(c).alias("prediction"), F.col(f"c{c}").alias("profiles")) for c in range(k)))
    rows = per.select("antenna_id", "total", F.explode(counts).alias("r"))
    return rows.select(
        "antenna_id",
        F.col("r.prediction").cast("int").alias("prediction"),
        F.col("r.profiles").alias("profiles"),
        (F.col("r.profiles") / F.col("total")).alias("share"),
    )


def multi_segment_clients(assignments: DataFrame) -> DataFrame:
    """Clients whose profiles fall into two or more segments (at most k values per client)."""
    per = assignments.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.array_sort(F.collect_set("prediction")).alias("segment_list")
    )
    return per.select(
        "client_id", "pairs", F.size("segment_list").cast("long").alias("segments"), "segment_list"
    ).where(F.col("segments") >= 2)


def segment_shift_between_weeks(weekly: DataFrame, centres: Centres, week_a, week_b) -> DataFrame:
    """Pairs active in both weeks, each week's profile scored with the same centres."""
    both = slots_of_weeks(weekly, week_a, week_b)
    for week in ("a", "b"):
        profiles = both.withColumns({"slots": F.col(week), "active": F.size(week)}).drop("distance")
        both = assign(profiles, centres).withColumnRenamed("prediction", f"prediction_{week}")
    return both.select(*PAIR, "prediction_a", "prediction_b", (F.col("prediction_a") != F.col("prediction_b")).alias("changed"))


def weekly_segments(weekly: DataFrame, centres: Centres) -> DataFrame:
    """The segment (``prediction``) of every pair's profile of every week."""
    return assign(weekly.withColumn("active", F.size("slots")), centres).select(*PAIR, "week_start", "prediction")


def segment_transition_matrix(weekly: DataFrame, centres: Centres) -> DataFrame:
    """Pairs per (week, segment, segment a week later), zero-filled, for weeks with pairs active in both."""
    following = Window.partitionBy(*PAIR).orderBy("week_start")
    moves = (
        weekly_segments(weekly, centres)
        .withColumn("next", F.lead(F.struct("week_start", "prediction")).over(following))
        .where(F.col("next.week_start") == F.date_add("week_start", 7))
    )
    cells = [(a, b) for a in range(centres.k) for b in range(centres.k)]
    counts = moves.groupBy("week_start").agg(
        *(F.count_if((F.col("prediction") == a) & (F.col("next.prediction") == b)).alias(f"n{a}_{b}") for a, b in cells)
    )
    rows = [F.struct(F.lit(a).alias("from_segment"), F.lit(b).alias("to_segment"), F.col(f"n{a}_{b}").alias("pairs")) for a, b in cells]
    return counts.select("week_start", F.inline(F.array(*rows)))


def city_segment_drift(weekly: DataFrame, centres: Centres, city_antennas: DataFrame, week_a, week_b) -> DataFrame:
    """Each segment's share of a city's profiles in two weeks, and the change between them.

    Profiles are counted per antenna first, so only a few rows an antenna meet the cities.
    """
    weeks = weekly.where(F.col("week_start").isin(week_a, week_b))
    per_antenna = weekly_segments(weeks, centres).groupBy("antenna_id", "week_start", "prediction").agg(F.count(F.lit(1)).alias("n"))
    joined = per_antenna.join(city_antennas.select("antenna_id", "city_name").distinct(), "antenna_id")

    def profiles(week, *segment: int) -> Column:
        chosen = F.col("week_start") == F.lit(week)
        for c in segment:
            chosen &= F.col("prediction") == c
        return F.sum(F.when(chosen, F.col("n")).otherwise(0))

    shares = [
        F.struct(
            F.lit(c).alias("prediction"),
            F.try_divide(profiles(week_a, c), profiles(week_a)).alias("share_a"),
            F.try_divide(profiles(week_b, c), profiles(week_b)).alias("share_b"),
        )
        for c in range(centres.k)
    ]
    rows = joined.groupBy("city_name").agg(F.array(*shares).alias("shares")).select("city_name", F.inline("shares"))
    return rows.withColumn("change", F.col("share_b") - F.col("share_a"))


def daily_segment_counts(events: DataFrame, centres: Centres) -> DataFrame:
    """Per day and cluster (zero-filled): profiles built from that day's events alone, scored.

    Many profiles of a day are active in the same few hours; each such set is scored once.
    """
    daily = (
        events.select(*PAIR, F.to_date("ts").alias("day"), hour_of_week("ts").alias("slot"))
        .groupBy(*PAIR, "day")
        .agg(*slot_mask_aggs("slot"))
        .groupBy("day", *WORDS)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("day", "n", mask_slots().alias("slots"), mask_active().alias("active"))
    )
    scored = assign(daily, centres)
    k = centres.k
    per_day = scored.groupBy("day").agg(*(F.sum(F.when(F.col("prediction") == c, F.col("n")).otherwise(0)).alias(f"c{c}") for c in range(k)))
    counts = F.array(*(F.struct(F.lit(c).alias("prediction"), F.col(f"c{c}").alias("profiles")) for c in range(k)))
    return per_day.select("day", F.explode(counts).alias("r")).select(
        "day", F.col("r.prediction").cast("int").alias("prediction"), F.col("r.profiles").alias("profiles")
    )


def segment_by_city(assignments: DataFrame, city_antennas: DataFrame) -> DataFrame:
    """Per (city, segment): profiles on antennas inside the city, and their distinct clients."""
    pairs = city_antennas.select("antenna_id", "city_name").distinct()
    joined = assignments.select("client_id", "antenna_id", "prediction").join(pairs, "antenna_id", "inner")
    return joined.groupBy("city_name", "prediction").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_distinct("client_id").alias("clients")
    )

