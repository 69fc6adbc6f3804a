r"""Write and read WARC archives as tables of chunks.

A payload longer than ``chunk_chars`` is cut into chunks, one row per record
and chunk number. Each chunk is a record of its own in the archive, linked by the
format's segment fields, so no file, row or task ever needs a whole large
payload at once. Spark's text writer stores the rows: a record ends with a
line feed, which is the line end that the writer adds. Archives are written as
``.gz`` and committed by Spark, on any storage it can reach.

Reading goes through the archives line by line. A record's length field says
which lines belong to it, whatever they contain; the digest of a payload is
carried from line to line and from chunk to chunk.

Equal payloads of at least ``least_bytes`` are stored once; the others become
revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import work_folder
from .tables import written

CHUNK_CHARS = 1 << 18
LEAST_BYTES = 1000
#: What WARC 1.1 calls a revisit of a page whose payload is stored already.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, chunks long, intact boolean"
)


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line ends in values become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def chunk_table(pages: DataFrame, least_bytes: int = LEAST_BYTES, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per record and chunk for ``pages(page_id, url, html)``.

    A null ``html`` is an empty payload. Of equal payloads the page with the
    largest id is the ``response``; pages without an id never are, unless all
    are. Rows that repeat the page of a response are responses too.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html).cast("long")
    rows = pages.select("page_id", "url", html.alias("html"), size.alias("payload_bytes"), F.sha1(html.cast("binary")).alias("payload_digest"))
    repeated = (
        rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n")
    )
    rows = rows.join(written(repeated, "repeated-payloads"), "payload_digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")) & (F.col("payload_bytes") >= least_bytes)
    rows = rows.withColumn("refers_to", F.when(revisit, F.col("original"))).withColumn("record_id", F.expr("uuid()"))
    pieces = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("html") / chunk_chars)).cast("int"))
    chunks = rows.withColumn("chunks", pieces).withColumn("chunk", F.explode(F.sequence(F.lit(1), F.col("chunks"))))
    return chunks.select(
        "record_id", "page_id", "url", "refers_to", "payload_bytes", "payload_digest", "chunks", "chunk",
        F.when(F.col("refers_to").isNotNull(), "").when(F.col("chunks") == 1, F.col("html"))
        .otherwise(F.substring("html", (F.col("chunk") - 1) * chunk_chars + 1, F.lit(chunk_chars))).alias("content"),
    )


def write_archives(pages: DataFrame, least_bytes: int = LEAST_BYTES, chunk_chars: int = CHUNK_CHARS) -> str:
    """Archive ``pages(page_id, url, html)`` in a new folder under the shared folder, and return it."""
    first, segmented = F.col("chunk") == 1, F.col("chunks") > 1
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    urn = lambda c: F.concat(F.lit("<urn:uuid:"), c, F.lit(">"))
    own = F.when(first, F.col("record_id")).otherwise(F.concat_ws("-", "record_id", F.col("chunk").cast("string")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", urn(own)),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Profile", F.when(kind == "revisit", SAME_PAYLOAD)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Segment-Number", F.when(segmented, F.col("chunk"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, urn(F.col("record_id")))),
        _header("WARC-Segment-Total-Length", F.when(segmented & (F.col("chunk") == F.col("chunks")), F.col("payload_bytes"))),
        _header("Page-Id", F.col("page_id")),
        _header("Refers-To-Page-Id", F.col("refers_to")),
        _header("Payload-Length", F.col("payload_bytes")),
        _header("Content-Length", F.octet_length("content")),
        F.lit("\r\n"), F.col("content"), F.lit("\r\n\r"),
    )
    folder = work_folder(pages.sparkSession, "archives")
    chunk_table(pages, least_bytes, chunk_chars).select(record.alias("value")).write.option("compression", "gzip").text(folder)
    return folder


class _Archive:
    """Reads one archive from its lines, holding one line and one digest at a time."""

    def __init__(self):
        self.headers: dict[str, str] = {}
        self.state, self.left = "between", 0
        self.record: dict | None = None

    def line(self, line: bytes) -> Iterator[dict]:
        """Take the next line (without its line feed); yields records as they are complete."""
        if self.state == "content":
            taken = min(self.left, len(line) + 1)
            self.digest.update(line[:taken] if taken <= len(line) else line + b"\n")
            self.record["seen"] += taken
            self.left -= taken
            if not self.left:
                self.state = "between"
        elif self.state == "headers":
            if line.rstrip(b"\r"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                self.headers[name.strip().lower()] = value.strip()
            else:
                yield from self.begin()
        elif line.startswith(b"WARC/"):
            self.state, self.headers = "headers", {}

    def begin(self) -> Iterator[dict]:
        head = self.headers
        if head.get("warc-type") != "continuation":
            yield from self.end()
            number = lambda name: int(head[name]) if name in head else None
            self.digest = hashlib.sha1()
            self.record = {
                "record_id": head.get("warc-record-id", "").removeprefix("<urn:uuid:").removesuffix(">"),
                "page_id": number("page-id"), "url": head.get("warc-target-uri"), "record_type": head.get("warc-type"),
                "refers_to": number("refers-to-page-id"), "payload_bytes": number("payload-length"),
                "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:"), "chunks": 0, "seen": 0,
            }
        self.record["chunks"] += 1
        self.left = int(head.get("content-length", 0))
        self.state = "content" if self.left else "between"

    def end(self) -> Iterator[dict]:
        """The record read so far, if any; the length and digest of a response are those of what was read."""
        if self.record:
            record, seen = self.record, self.record.pop("seen")
            found = self.digest.hexdigest()
            record["intact"] = record["record_type"] == "revisit" or (found, seen) == (record["payload_digest"], record["payload_bytes"])
            if record["record_type"] != "revisit":
                record |= {"payload_bytes": seen, "payload_digest": found}
            yield record
        self.record = None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[f.split()[1]]) for f in RECORDS.split(", ")])
    archive, path, rows = _Archive(), None, []
    for batch in batches:
        for own, line in zip(batch.column("path").to_pylist(), batch.column("line")):
            if own != path:
                rows += archive.end()
                archive, path = _Archive(), own
            rows += archive.line(line.as_py())
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    rows += archive.end()
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record in the ``.gz`` archives of a folder.

    ``intact`` says whether length and digest match what the archive states.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(_records, RECORDS)
