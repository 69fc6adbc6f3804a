"""Write a validated table and its quarantine in one pass.

A ``classify_*`` result holds accepted and rejected rows side by side. It is
written once, partitioned by ``outcome``: accepted rows keep their typed
columns, rejected rows their raw text and a reason. Both halves come from the
same scan and the same validation, so they always add up to the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.sources.tables import path_exists

ACCEPTED = "accepted"
REJECTED = "rejected"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_validated(classified: DataFrame, folder: str, typed: tuple[str, ...], raw: dict[str, str]) -> str:
    """Write ``classified`` under ``folder/outcome=accepted`` and ``folder/outcome=rejected``.

    ``typed`` names the accepted rows' columns; ``raw`` maps each quarantine
    column to the column of ``classified`` holding its raw text.
    """
    ok = F.col("reason").isNull()
    table = classified.select(
        *(F.when(ok, F.col(c)).alias(f"t_{c}") for c in typed),
        *(F.when(~ok, F.col(src)).alias(f"r_{name}") for name, src in raw.items()),
        "reason",
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )
    with _both_files_open(classified.sparkSession):
        table.write.partitionBy("outcome").parquet(folder)
    return folder


@contextmanager
def _both_files_open(spark: SparkSession) -> Iterator[None]:
    """Let a task write both outcomes side by side; otherwise it would first sort all its rows by outcome, in memory."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(max(int(before), 2)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def _read_half(spark: SparkSession, folder: str, outcome: str, prefix: str, cols: tuple[str, ...], schema: str) -> DataFrame:
    path = f"{folder}/outcome={outcome}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = [*(f"{prefix}{c}" for c in cols)]
    out = [F.col(n).alias(c) for n, c in zip(names, cols)]
    if outcome == REJECTED:
        out.append(F.col("reason"))
    return spark.read.parquet(path).select(*out)


def read_accepted(spark: SparkSession, folder: str, typed: tuple[str, ...], schema: str) -> DataFrame:
    """Accepted rows written by :func:`write_validated` (``schema`` is used when there are none)."""
    return _read_half(spark, folder, ACCEPTED, "t_", typed, schema)


def read_rejected(spark: SparkSession, folder: str, raw: tuple[str, ...], schema: str) -> DataFrame:
    """Quarantined rows with their reason (``schema`` is used when there are none)."""
    return _read_half(spark, folder, REJECTED, "r_", raw, schema)
