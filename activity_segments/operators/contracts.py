"""Contract periods of clients: typed dates, who is under contract and who leaves.

Contracts are exported later than the events, so an end date may lie after the
last event. ``contract_status`` looks at a day in the past: it tells who was
under contract then, and who left within the months that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_segments.functions.text import trim_blank
from activity_segments.sources.tables import CONTRACT_FIELDS

CONTRACT_COLUMNS = ("client_id", "start_date", "end_date", "plan")


def calendar_day(text: Column) -> Column:
    """The day that ``dd/MM/yyyy`` names, or null when it doesn't exist or is written otherwise."""
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), iso.try_cast("date"))


def classify_contract_periods(raw: DataFrame) -> DataFrame:
    """Parse contract rows: every field trimmed, an existing start, and no end or one not before it.

    Keeps every input row with its raw fields as ``raw_*``; ``reason`` is null
    for accepted rows. An empty end means that the contract is still running.
    """
    fields = raw.select(*(F.col(f).alias(f"raw_{f}") for f in CONTRACT_FIELDS), *(trim_blank(f).alias(f) for f in CONTRACT_FIELDS))
    typed = fields.withColumns({
        "running": F.coalesce(F.col("end_date"), F.lit("")) == "",
        "start_date": calendar_day(F.col("start_date")),
        "end_date": calendar_day(F.col("end_date")),
    })
    reason = (
        F.when(F.col("start_date").isNull(), "start is not an existing dd/MM/yyyy day")
        .when(~F.col("running") & F.col("end_date").isNull(), "end is not an existing dd/MM/yyyy day")
        .when(F.col("end_date") < F.col("start_date"), "contract ends before it starts")
    )
    return typed.withColumn("reason", reason).drop("running")


def contract_periods(raw: DataFrame) -> DataFrame:
    """Accepted periods; repeated and overlapping ones all stay."""
    return classify_contract_periods(raw).where("reason is null").select(*CONTRACT_COLUMNS)


def contract_status(periods: DataFrame, day: dt.date, horizon: dt.date) -> DataFrame:
    """Clients under contract on ``day``: days since the earliest start of their running periods, and
    whether all of these end by ``horizon``.
    """
    running = periods.where((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day)))
    ends = F.coalesce(F.col("end_date") <= horizon, F.lit(False))
    return running.groupBy("client_id").agg(
        F.datediff(F.lit(day), F.min("start_date")).alias("tenure_days"), F.bool_and(ends).alias("leaves")
    )


def segment_churn(assignments: DataFrame, status: DataFrame) -> DataFrame:
    """Clients and leavers of every segment, by full years under contract; a null year stands for all of them.

    A client counts once in each segment in which it has a profile.
    """
    members = assignments.select("client_id", "prediction").distinct().join(status, "client_id")
    years = members.select("prediction", F.floor(F.col("tenure_days") / 365).cast("int").alias("tenure_years"), "leaves")
    prediction, year = F.col("prediction"), F.col("tenure_years")
    counts = years.groupingSets([[prediction, year], [prediction]], prediction, year).agg(
        F.count("*").alias("clients"), F.count_if("leaves").alias("leavers")
    )
    return counts.withColumn("churn", F.col("leavers") / F.col("clients"))
