"""Delete clients from stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 8
"""Characters of an id by which texts that may contain it are found."""


def former_clients(periods: DataFrame, day: dt.date) -> DataFrame:
    """Non-empty ids whose contracts have all ended by ``day``."""
    ended = F.bool_and(F.coalesce(F.col("end_date") <= day, F.lit(False)))
    return periods.where("client_id <> ''").groupBy("client_id").agg(ended.alias("ended")).where("ended").select("client_id")


def texts_naming(texts: DataFrame, clients: DataFrame) -> DataFrame:
    """The distinct ``client_id`` texts that contain the id of one of ``clients`` anywhere, in upper or lower case.

    Texts and ids meet by the first characters of the id, so no text is
    compared with every id. Cutting a text up takes linear time, and its pieces
    travel with a hash of the text, not with the text itself.
    """
    ids = clients.select(F.lower("client_id").alias("id")).distinct().withColumn("piece", F.substring("id", 1, ANCHOR))
    lengths = sorted(r[0] for r in ids.select(F.length("piece")).distinct().collect())
    texts = texts.select("client_id").where("client_id is not null").distinct().withColumn("text", F.xxhash64("client_id"))
    pieces = [F.regexp_extract_all(F.lower("client_id"), F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in lengths]
    cut = texts.select("text", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *pieces))).alias("piece"))
    near = cut.join(ids, "piece").select("text", "id").distinct()
    return texts.join(near, "text").where(F.contains(F.lower("client_id"), F.col("id"))).select("client_id").distinct()


def without_clients(table: DataFrame, clients: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``client_id`` is none of ``clients``; null ids stay."""
    return table.join(clients, "client_id", "left_anti").select(*table.columns)
