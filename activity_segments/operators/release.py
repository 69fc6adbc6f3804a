"""Segment shares by demographic group that hide small groups.

The release shows as many columns as it can. A column is shown or hidden for
all rows alike, so that no reader can combine coarse and fine groups.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_COLUMNS = ("age", "gender", "nationality", "civil_status", "socioeconomic_level")
LEAST_CLIENTS = 10
"""Groups with fewer distinct clients are withheld."""
MOST_WITHHELD_PERCENT = 5
"""Most clients, in percent of all, that a release may withhold."""


def withheld_clients(members: DataFrame, least_clients: int = LEAST_CLIENTS) -> DataFrame:
    """Distinct clients in groups of under ``least_clients``, for every choice of shown columns.

    ``members`` has one row per client and combination of group columns. Each
    row is counted in all choices at once. Only small groups are joined back, so
    each key has few rows on one side; skewed keys on the other are split at run time.
    """
    choices = [F.struct(F.lit(at).alias("choice"), *(F.when(F.lit(shown), F.col(c)).alias(c) for c, shown in zip(GROUP_COLUMNS, flags)))
               for at, flags in enumerate(product((True, False), repeat=len(GROUP_COLUMNS)))]
    rows = members.select("client_id", F.explode(F.array(*choices)).alias("grp"))
    small = rows.groupBy("grp").agg(F.count_distinct("client_id").alias("n")).where(F.col("n") < least_clients).select("grp")
    return rows.join(small, "grp").groupBy(F.col("grp.choice").alias("choice")).agg(F.count_distinct("client_id").alias("withheld"))


def shown_columns(members: DataFrame, least_clients: int, most_withheld_percent: float) -> tuple[str, ...] | None:
    """The columns to show: most columns, then fewest clients withheld, then the earlier ones; None if no choice is allowed."""
    total = members.select("client_id").distinct().count()
    withheld = {r["choice"]: r["withheld"] for r in withheld_clients(members, least_clients).collect()}
    allowed = [
        (-sum(flags), withheld.get(at, 0), at, flags)
        for at, flags in enumerate(product((True, False), repeat=len(GROUP_COLUMNS)))
        if 100 * withheld.get(at, 0) <= most_withheld_percent * total
    ]
    return tuple(c for c, shown in zip(GROUP_COLUMNS, min(allowed)[3]) if shown) if allowed else None


def anonymous_segment_release(
    enriched: DataFrame, least_clients: int = LEAST_CLIENTS, most_withheld_percent: float = MOST_WITHHELD_PERCENT
) -> DataFrame:
    """Clients, profiles and share of segment 1 per group of ``enriched`` (read twice or more: store it first).

    Ages are lowered to a multiple of ten. Hidden columns are null.
    """
    rows = enriched.withColumn("age", (F.floor(F.col("age") / 10) * 10).cast("int"))
    shown = shown_columns(rows.select("client_id", *GROUP_COLUMNS).distinct(), least_clients, most_withheld_percent)
    groups = [F.col(c) if c in (shown or ()) else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in GROUP_COLUMNS]
    profiles = rows.select("client_id", "antenna_id", "prediction", *groups).distinct()
    out = profiles.groupBy(*GROUP_COLUMNS).agg(
        F.count_distinct("client_id").alias("clients"), F.count("*").alias("profiles"), F.avg((F.col("prediction") == 1).cast("double")).alias("share_1")
    )
    return out.where((F.col("clients") >= least_clients) & F.lit(shown is not None))
