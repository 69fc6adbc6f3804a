"""Hour-of-week activity profiles.

A profile is the set of hour-of-week slots in which a (client, antenna) pair
had any accepted event, in any week: presence only, so repeating, reordering or
shifting events by whole weeks leaves it unchanged. Profiles are built with one
shuffle: events are folded into three ``bit_or`` words per pair, which
combines map-side, so a pair with millions of events (a network probe) costs
one 24-byte buffer per partition rather than one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_segments import SLOTS
from activity_segments.functions.dates import hour_of_week, week_start
from activity_segments.functions.slots import WORDS, mask_active, mask_slots, mask_vector, merge_mask_aggs, slot_mask_aggs

PAIR = ("client_id", "antenna_id")


def event_hour_of_week(events: DataFrame) -> DataFrame:
    """One row per accepted event: client_id, antenna_id, ts, slot."""
    return events.select("client_id", "antenna_id", "ts", hour_of_week("ts").alias("slot"))


def slot_masks(events: DataFrame, keys: tuple[str, ...] = PAIR) -> DataFrame:
    """One row per ``keys`` group with its active-slot mask (``w0``, ``w1``, ``w2``)."""
    slotted = events.select(*keys, hour_of_week("ts").alias("slot"))
    return slotted.groupBy(*keys).agg(*slot_mask_aggs("slot"))


def profiles(events: DataFrame, keys: tuple[str, ...] = PAIR) -> DataFrame:
    """Profiles with mask words, sorted ``slots`` and ``active`` (the slot count)."""
    return slot_masks(events, keys).select(*keys, *WORDS, mask_slots().alias("slots"), mask_active().alias("active"))


def active_slots(events: DataFrame) -> DataFrame:
    """client_id, antenna_id and the sorted distinct slots of the pair."""
    return slot_masks(events).select(*PAIR, mask_slots().alias("slots"))


def activity_vectors(events: DataFrame) -> DataFrame:
    """client_id, antenna_id, the 168-wide 0/1 ``features`` array and ``active``."""
    return slot_masks(events).select(
        *PAIR, mask_vector().alias("features"), mask_active().alias("active")
    )


def weekly_active_slots(events: DataFrame) -> DataFrame:
    """Active slots per pair for each calendar week (``week_start`` is its Monday)."""
    return slots_by_week(weekly_masks(events))


def slots_by_week(masks: DataFrame) -> DataFrame:
    """The result of :func:`weekly_masks` with sorted ``slots`` instead of mask words."""
    return masks.select(*PAIR, "week_start", mask_slots().alias("slots"))


def weekly_masks(events: DataFrame) -> DataFrame:
    """The active-slot mask of every pair in each calendar week."""
    return slot_masks(events.withColumn("week_start", week_start("ts")), (*PAIR, "week_start"))


def profiles_of_weeks(masks: DataFrame) -> DataFrame:
    """The same profiles as :func:`profiles`, from the result of :func:`weekly_masks`."""
    merged = masks.groupBy(*PAIR).agg(*merge_mask_aggs())
    return merged.select(*PAIR, *WORDS, mask_slots().alias("slots"), mask_active().alias("active"))


def slots_of_weeks(weekly: DataFrame, week_a, week_b) -> DataFrame:
    """Pairs active in both weeks with the slots of each, as ``a`` and ``b``."""
    of = lambda week: F.max(F.when(F.col("week_start") == F.lit(week), F.col("slots")))
    pairs = weekly.where(F.col("week_start").isin(week_a, week_b)).groupBy(*PAIR).agg(of(week_a).alias("a"), of(week_b).alias("b"))
    return pairs.where("a IS NOT NULL AND b IS NOT NULL")


def profile_stability(weekly: DataFrame, week_a, week_b) -> DataFrame:
    """Overlap of each pair's slots between two weeks, for pairs active in both.

    ``weekly`` is the result of :func:`weekly_active_slots`; the weeks are
    given by their Monday dates.
    """
    both = slots_of_weeks(weekly, week_a, week_b)
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    return both.select(
        *PAIR,
        F.size("a").alias("week_a"),
        F.size("b").alias("week_b"),
        common.alias("common"),
        (common / union).alias("jaccard"),
    )


def antenna_profiles(slot_sets: DataFrame) -> DataFrame:
    """Share of each antenna's pairs active in every slot.

    ``slot_sets`` holds (client_id, antenna_id, slots). Slots are exploded per
    pair (at most 168 rows each) and counted per (antenna, slot), so no group
    ever holds more than 168 counters.
    """
    pairs = slot_sets.groupBy("antenna_id").agg(F.count(F.lit(1)).alias("pairs"))
    per_slot = (
        slot_sets.select("antenna_id", F.explode("slots").alias("slot"))
        .groupBy("antenna_id", "slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("antenna_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("counts"))
    )
    joined = pairs.join(per_slot, "antenna_id", "left")
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("counts"), i), F.lit(0)) / F.col("pairs"),
    )
    return joined.select("antenna_id", "pairs", profile.alias("profile"))


def pick_vectors(vectors: DataFrame, key: str, a_key, b_key, vector: str) -> DataFrame:
    """One row holding the vectors of rows ``key == a_key`` (as ``a``) and ``key == b_key`` (as ``b``).

    A global aggregate always yields exactly one row; a missing key gives null.
    """
    def pick(k):
        return F.first(F.when(F.col(key) == F.lit(k), F.col(vector)), ignorenulls=True)

    return vectors.agg(pick(a_key).alias("a"), pick(b_key).alias("b"))


def compare_vectors(pair: DataFrame, by: int = 24) -> DataFrame:
    """Line up two 168-slot vectors slot by slot in blocks of ``by``.

    ``pair`` is a one-row frame with ARRAY<DOUBLE> columns ``a`` and ``b``; a
    null vector stands for all zeros. Output: slot, block, offset, a, b, diff.
    """
    slots = pair.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    av = F.coalesce(F.get(F.col("a"), F.col("slot")), F.lit(0.0))
    bv = F.coalesce(F.get(F.col("b"), F.col("slot")), F.lit(0.0))
    return slots.select(
        F.col("slot").cast("int").alias("slot"),
        (F.col("slot") / by).cast("int").alias("block"),
        (F.col("slot") % by).cast("int").alias("offset"),
        av.alias("a"),
        bv.alias("b"),
        (av - bv).alias("diff"),
    )
