"""Hour-of-week slot sets held as three 56-bit words.

A profile records presence only, so the set of active slots of a pair is a
168-bit mask. Holding it as three BIGINT words lets Spark aggregate events with
``bit_or``, a fixed-width aggregate that combines map-side and runs inside
whole-stage code generation, instead of shuffling every event or building
object sets. Words hold slots 0-55, 56-111 and 112-167.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_segments import SLOTS

WORD_BITS = 56
WORDS = ("w0", "w1", "w2")


def slot_mask_aggs(slot: str = "slot", prefix: str = "") -> list[Column]:
    """Aggregates folding the column ``slot`` into the three words ``w0``, ``w1``, ``w2``."""
    return [
        F.expr(f"bit_or(if({slot} div {WORD_BITS} = {i}, shiftleft(1L, {slot} % {WORD_BITS}), 0L))").alias(
            f"{prefix}{w}"
        )
        for i, w in enumerate(WORDS)
    ]


def merge_mask_aggs(prefix: str = "") -> list[Column]:
    """Aggregates taking the union of masks that are already built."""
    return [F.bit_or(F.col(f"{prefix}{w}")).alias(f"{prefix}{w}") for w in WORDS]


def _word_sql(index: str, prefix: str) -> str:
    w0, w1, w2 = (f"{prefix}{w}" for w in WORDS)
    return f"(CASE WHEN {index} < {WORD_BITS} THEN {w0} WHEN {index} < {2 * WORD_BITS} THEN {w1} ELSE {w2} END)"


def mask_slots(prefix: str = "") -> Column:
    """Active slots of a mask, ascending, as ARRAY<INT>."""
    word = _word_sql("i", prefix)
    return F.expr(f"filter(sequence(0, {SLOTS - 1}), i -> (shiftright({word}, i % {WORD_BITS}) & 1L) = 1L)")


def mask_active(prefix: str = "") -> Column:
    """Number of active slots of a mask."""
    return F.expr(" + ".join(f"bit_count({prefix}{w})" for w in WORDS)).cast("int")


def mask_vector(prefix: str = "") -> Column:
    """168 doubles from a mask: 1.0 where the slot is active, else 0.0."""
    word = _word_sql("i", prefix)
    return F.expr(f"transform(sequence(0, {SLOTS - 1}), i -> cast(shiftright({word}, i % {WORD_BITS}) & 1L AS DOUBLE))")
