"""Table readers.

Raw tables are folders of ';' files with one header line each, e.g.
``<root>/<collector>/telephoneEvents-dd_MM_yyyy.csv``. They are read with a
fixed positional schema: nothing is inferred and every field stays text, so
that validation sees each line exactly as it was delivered. Landed tables
(Parquet or any other Spark format) carry the same text columns plus
``file_name``, the path of the delivered file relative to the table root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from activity_segments.functions.text import joined_line

EVENT_FIELDS = ("client_id", "date", "antenna_id")
CLIENT_FIELDS = ("client_id", "age", "gender", "nationality", "civil_status", "socioeconomic_level")
ANTENNA_FIELDS = ("antenna_id", "intensity", "x", "y")
CITY_FIELDS = ("city_name", "population", "x1", "x2", "x3", "x4", "x5")
CONTRACT_FIELDS = ("client_id", "start_date", "end_date", "plan")
COUNTER_FIELDS = ("antenna_id", "azimuth", "hour", "connections")

_LINE_SCHEMA = StructType([StructField("line", StringType())])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of its file system."""
    hpath, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def _without_scheme(c):
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and are left alone (no shuffle);
    a single unsplittable file would otherwise be validated by one task. Rows
    are hashed on all their columns, which is deterministic when a lost task
    is recomputed and does not gather one hot key into one partition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *df.columns)
    return df


def read_table(spark: SparkSession, path: str, fields: tuple[str, ...] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a landed table; ``fields`` selects (and so prunes) its columns."""
    df = spark.read.format(fmt).load(path)
    if fields is not None:
        df = df.select(*fields)
    return df


def scan_lines(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Every line of every file under ``root`` as (file_name, line), header lines skipped.

    Lines are kept whole: the separator is a control character that never
    occurs in the data and quoting is off. ``file_name`` is the file's path
    relative to ``root``. A missing ``root`` yields no rows. ``stream`` reads
    files as they arrive; the folder must exist then.
    """
    schema = StructType([StructField("file_name", StringType()), StructField("line", StringType())])
    if not stream and not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    raw = (
        (spark.readStream if stream else spark.read).schema(_LINE_SCHEMA)
        .options(header=True, sep="\u0001", quote="", escape="\u0000", nullValue="\u0000", recursiveFileLookup=True)
        .csv(root)
    )
    prefix = _without_scheme(F.lit(qualified_path(spark, root).rstrip("/")))
    full = _without_scheme(F.col("_metadata.file_path"))
    relative = F.regexp_replace(F.substring(full, F.length(prefix) + 2, 1 << 20), r"^/+", "")
    return raw.select(relative.alias("file_name"), F.col("line"))


def read_delimited_files(spark: SparkSession, root: str, fields: tuple[str, ...], sep: str = ";", stream: bool = False) -> DataFrame:
    """Raw ';' files under ``root`` as text columns ``fields`` plus ``file_name``.

    A line splits into at most ``len(fields)`` parts; anything beyond the last
    separator stays in the last field, so joining the fields again gives the
    original line back for validation.
    """
    lines = scan_lines(spark, root, stream)
    parts = F.split(F.col("line"), sep, len(fields))
    cols = [F.get(parts, i).alias(f) for i, f in enumerate(fields)]
    return lines.select(*cols, "file_name")


def scan_events(df: DataFrame) -> DataFrame:
    """(file_name, line) view of a landed event table: the three fields joined by ';'."""
    return df.select("file_name", joined_line(*EVENT_FIELDS).alias("line"))
