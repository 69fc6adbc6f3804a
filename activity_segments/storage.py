"""Where jobs keep intermediate tables and outputs.

Intermediate tables that several passes reuse (profiles, k-means patterns) are
written as Parquet under the cluster's shared checkpoint folder and read back:
this cuts the lineage, and a lost executor costs a re-read rather than a
recomputation from raw events. The folder is the session's
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory); when none
is configured, tables are persisted to memory and disk instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster-wide checkpoint folder named by the session, if any."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def require_shared_folder(spark: SparkSession) -> str:
    """The shared folder; a single-machine session without one gets a fresh temporary folder.

    On a cluster an unset folder is an error: executors on other machines
    could not read what a machine-local folder holds.
    """
    folder = shared_folder(spark)
    if folder is not None:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return shared_folder(spark)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job's outputs."""
    return f"{require_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class OwnFolder:
    """A fresh folder under the shared folder that its maker can remove again.

    It can only remove the folder that it named itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._path = spark, work_folder(spark, name)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stash(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Materialise ``df`` once for repeated use, cutting its lineage when possible.

    With a shared folder the rows are written as Parquet there and read back;
    otherwise they are persisted (memory, then disk). A table small enough to
    come back in fewer partitions than there are cores is spread over all of
    them, so the passes that reuse it run in parallel. ``file_rows`` limits the
    rows of a written file, for passes that hold far more per row than is
    stored: tasks then read few files, however well these compress.
    """
    folder = shared_folder(df.sparkSession)
    if folder is None and not df.sparkSession.sparkContext.master.startswith("local"):
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    spark = df.sparkSession
    path = f"{require_shared_folder(spark)}/stash-{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    back = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if back.rdd.getNumPartitions() < cores:
        # A small table came back in few files: spread it over every core once
        # and keep it in memory for the passes that follow. A lost copy is
        # rebuilt from the written files.
        back = back.repartition(cores).persist(StorageLevel.MEMORY_AND_DISK)
    return back
