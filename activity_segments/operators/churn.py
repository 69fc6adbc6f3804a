"""The chance that a client ends its contract, learned from other clients.

A client's score never depends on its own outcome: clients are dealt into folds
by their id, and each fold is scored by a logistic regression fitted on the
others. A last model, fitted on all clients, is what later jobs score with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_segments.operators.contracts import contract_status
from activity_segments.storage import stash

FOLDS = 5
FEATURES = ("activity", "trend", "unsteadiness", "tenure", "prepaid", "yearly", "earlier_contract")


def client_features(events: DataFrame, periods: DataFrame, day: dt.date, horizon: dt.date) -> DataFrame:
    """One row per client under contract on ``day``: its status and what was known about it on that day.

    Counts enter as logarithms. Trend compares the last seven days with the days before.
    """
    last_week = F.to_date("ts") > day - dt.timedelta(days=7)
    counts = events.groupBy("client_id").agg(F.count_if(~last_week).alias("before"), F.count_if(last_week).alias("recent"))
    plan, known = F.lower("plan"), F.col("start_date") <= day
    ended = F.coalesce(F.col("end_date") <= day, F.lit(False))
    has = lambda condition: F.max(F.coalesce(known & condition, F.lit(False)).cast("double"))
    past = periods.groupBy("client_id").agg(
        has(~ended & (plan == "prepaid")).alias("prepaid"), has(~ended & (plan == "yearly")).alias("yearly"), has(ended).alias("earlier_contract")
    )
    before, recent = (F.coalesce(F.col(c), F.lit(0)) for c in ("before", "recent"))
    trend = F.log((recent + 1) / (before + 1))
    joined = contract_status(periods, day, horizon).join(past, "client_id").join(counts, "client_id", "left")
    return joined.select(
        "client_id", "tenure_days", "leaves", F.log1p(before + recent).alias("activity"), trend.alias("trend"), F.abs(trend).alias("unsteadiness"),
        F.log1p("tenure_days").alias("tenure"), "prepaid", "yearly", "earlier_contract",
    )


def fit_churn(clients: DataFrame) -> PipelineModel:
    """Logistic regression of ``leaves`` on the features; needs clients of both outcomes."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(clients).select("features", F.col("leaves").cast("double").alias("label"))
    return PipelineModel(stages=[assembler, LogisticRegression(regParam=1e-4).fit(rows)])


def score_clients(model: PipelineModel, clients: DataFrame) -> DataFrame:
    """``clients`` with ``score``, the chance of leaving, to six places."""
    scored = model.transform(clients)
    return scored.select(*clients.columns, F.round(F.get(vector_to_array("probability"), 1), 6).alias("score"))


def churn_scores(features: DataFrame, folder: str) -> DataFrame:
    """client_id, tenure_days, score and leaves of every client; the model for later scoring goes to ``folder``.

    Where the other folds hold a single outcome, or no clients, nothing can be
    learned: the score is then their share of leavers, or one half. Without
    both outcomes among all clients no model is saved.
    """
    fold = F.pmod(F.xxhash64("client_id"), F.lit(FOLDS)).cast("int")
    clients = stash(features.withColumn("fold", fold), "churn-features")
    found = {r["fold"]: (r["n"], r["left"]) for r in clients.groupBy("fold").agg(F.count("*").alias("n"), F.count_if("leaves").alias("left")).collect()}
    total, leavers = (sum(counts[i] for counts in found.values()) for i in (0, 1))
    if 0 < leavers < total:
        fit_churn(clients).save(folder)
    scored = clients.limit(0).withColumn("score", F.lit(0.0))
    for number, (n, left) in sorted(found.items()):
        own, others = clients.where(F.col("fold") == number), clients.where(F.col("fold") != number)
        if 0 < leavers - left < total - n:
            part = score_clients(fit_churn(others), own)
        else:
            part = own.withColumn("score", F.lit((leavers - left) / (total - n) if total > n else 0.5))
        scored = scored.unionByName(part)
    return scored.select("client_id", "tenure_days", "score", "leaves")
