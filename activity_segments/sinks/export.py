"""Report and text exports.

``export_report`` writes the file format the segmentation has always produced:
one ';' file named ``analysis.csv`` with a header, alone in a folder named by
the run time. Its parts are written in parallel and then joined;
``export_partitioned`` keeps them apart, one subfolder per segment. Existing
folders are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.functions.text import csv_field

RUN_FOLDER_FORMAT = "%Y-%m_%d-%H-%M-%S"
"""Folder name of a run: year-month_day-hour-minute-second."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


CLAIM = "_claim"


def _claimed(spark: SparkSession, folder: str) -> bool:
    """Take a folder that nobody has, by creating a file in it; of two runs at once only one succeeds."""
    if _exists(spark, folder):
        return False
    claim, fs = _fs(spark, f"{folder}/{CLAIM}")
    if not fs.createNewFile(claim):
        return False
    if len(fs.listStatus(claim.getParent())) > 1:  # another run came first and has released its claim
        fs.delete(claim, False)
        return False
    return True


def claim_folder(spark: SparkSession, output: str, name: str | None = None, now: dt.datetime | None = None) -> str:
    """Create ``output/<name or run time>``, or ``...-<hour><minute>`` when that exists (then a counter)."""
    now = now or dt.datetime.now()
    base = f"{output.rstrip('/')}/{name or now.strftime(RUN_FOLDER_FORMAT)}"
    fallback = f"{base}-{now.hour}{now.minute}"
    candidates = chain([base, fallback], (f"{fallback}-{n}" for n in count(2)))
    return next(c for c in candidates if _claimed(spark, c))


JOINABLE = ("csv", "json", "text")
"""Formats whose files can be joined end to end."""


def _part_files(fs, folder) -> list:
    """The files of a written folder that hold anything, in order."""
    parts = [s for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    return sorted((s.getPath() for s in parts if s.getLen()), key=lambda p: p.getName())


def _join_files(spark: SparkSession, fs, parts: list, target) -> None:
    """Write the bytes of ``parts`` one after another into the file ``target``, holding one buffer of them at a time."""
    copy = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    out = fs.create(target, False)
    try:
        for part in parts:
            rows = fs.open(part)
            try:
                copy(rows, out, 1 << 20, False)
            finally:
                rows.close()
    finally:
        out.close()


def export_report(
    df: DataFrame, output: str, fmt: str = "csv", sep: str = ";", now: dt.datetime | None = None, name: str | None = None
) -> str:
    """Write ``df`` as one ``analysis.<fmt>`` file with a header in a fresh folder; returns the file path.

    The folder is called ``name`` or, without one, by the run time. Tasks write
    the header and their rows as parts into a staging folder inside it; the parts
    are then joined and the staging folder (created by this call) removed. A
    format whose files cannot be joined is written by one task.
    """
    spark = df.sparkSession
    folder = claim_folder(spark, output, name, now)
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:8]}"
    hstaging, fs = _fs(spark, staging)
    header = []
    if fmt in JOINABLE:
        spark.createDataFrame([], df.schema).write.format(fmt).options(header=True, sep=sep).save(staging)
        header = _part_files(fs, hstaging)
    else:
        df = df.repartition(1)
    df.write.format(fmt).mode("append").options(header=False, sep=sep).save(staging)
    rows = [p for p in _part_files(fs, hstaging) if p not in header]
    target, _ = _fs(spark, f"{folder}/analysis.{fmt}")
    _join_files(spark, fs, header + rows, target)
    fs.delete(hstaging, True)
    fs.delete(_fs(spark, f"{folder}/{CLAIM}")[0], False)
    return str(target.toString())


def export_partitioned(df: DataFrame, output: str, segment_col: str, sep: str = ";") -> str:
    """Write ``df`` in parallel as ';' files with headers, one ``segment=<value>`` subfolder per segment.

    Files keep every column, the segment included. Fails if ``output`` exists.
    """
    spark = df.sparkSession
    if _exists(spark, output):
        raise FileExistsError(output)
    df.withColumn("segment", F.col(segment_col)).write.partitionBy("segment").options(header=True, sep=sep).csv(output)
    return output


def text_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """(is_header, line): one header line from the column names, then one CSV line per row.

    A value is quoted only when it holds the separator, a quote or a line
    break; inner quotes are doubled. The header row is its own first partition,
    so written text starts with it.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([(True, sep.join(df.columns))], "is_header boolean, line string").coalesce(1)
    body = df.select(F.lit(False).alias("is_header"), F.concat_ws(sep, *(csv_field(c, sep) for c in df.columns)).alias("line"))
    return header.unionByName(body)


def export_text_lines(df: DataFrame, output: str, sep: str = ",") -> str:
    """Write :func:`text_lines` of ``df`` as text files; the first file holds the header line."""
    text_lines(df, sep).select("line").write.text(output)
    return output
