"""Draw the documents that look most like a target set, with some chance for all.

Texts are compared by their runs of words, hashed to a fixed number of buckets.
A bucket that the target uses more than the corpus does has a positive gain; a
document's weight is the mean gain of its runs. Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement, each with a
chance that grows with its weight.

Each document is read once. Its words, joined by single spaces, pass through one
running CRC that is stored after every word. The CRC of any run then follows from
two stored values: the one before the run is shifted by the run's length, which is
multiplication in GF(2), and cancelled from the one at its end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: About how much text has its runs hashed together.
BYTES_AT_ONCE = 1 << 21

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
NORMAL = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


@lru_cache(maxsize=1)
def _shifts() -> list[np.ndarray]:
    """Tables that shift CRCs by 1, 2, 4, ... bytes: for each of their four bytes, what each value becomes."""
    zero = zlib.crc32(b"\0")
    tables = [np.array([[zlib.crc32(b"\0", v << 8 * b) ^ zero for v in range(256)] for b in range(4)], np.uint32)]
    while len(tables) < 40:
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


def _shifted(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def crcs_between(before: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRCs of the last ``size`` bytes, from those of all bytes before them and of all up to their end."""
    before = before.astype(np.uint32)
    for bit in range(int(size.max(initial=0)).bit_length()):
        moves = np.flatnonzero(size >> bit & 1)
        before[moves] = _shifted(before[moves], _shifts()[bit])
    return before ^ end


def word_prefixes(text: bytes | None) -> tuple[list[int], list[int]]:
    """For each word of a text the length and CRC of the normalised text up to its end."""
    words = (text or b"").translate(NORMAL).split()
    pieces = b"\n ".join(words).split(b"\n") if words else []
    return list(accumulate(map(len, pieces))), list(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=0))[1:]


def run_buckets(texts: list[bytes | None], longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text its number of words, and the buckets of all its runs of 1 to ``longest`` words."""
    prefixes = [word_prefixes(t) for t in texts]
    counts = np.array([len(ends) for ends, _ in prefixes], np.int64)
    ends = np.concatenate([np.array(e, np.int64) for e, _ in prefixes] or [np.empty(0, np.int64)])
    crcs = np.concatenate([np.array(c, np.uint32) for _, c in prefixes] or [np.empty(0, np.uint32)])
    text = np.repeat(np.arange(len(texts)), counts)
    word = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Before the first word lies nothing; before each other one, the previous word and a blank.
    blank = np.full(len(ends), zlib.crc32(b" "), np.uint32)
    later = word > 0
    starts, before = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.uint32)
    previous = np.flatnonzero(later) - 1
    starts[later] = ends[previous] + 1
    before[later] = _shifted(crcs[previous], _shifts()[0]) ^ blank[previous]
    found, owner = [], []
    for size in range(1, longest + 1):
        last = np.flatnonzero(word >= size - 1)
        first = last - size + 1
        found.append(crcs_between(before[first], crcs[last], ends[last] - starts[first]) % buckets)
        owner.append(text[last])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return counts, np.split(found[order], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def hashed_runs(docs: DataFrame, doc_id: str = "doc_id", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Per row of ``docs`` its id, ``n_words`` and ``runs``, the buckets of its runs of words, two or four bytes each."""
    store = "<u2" if buckets <= 1 << 16 else "<u4"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            read = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(read // BYTES_AT_ONCE)) + 1), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                words, runs = run_buckets(texts[start:stop].to_pylist(), longest, buckets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:stop], pa.array(words, pa.int64()), pa.array([r.astype(store).tobytes() for r in runs], pa.binary())],
                    ["id", "n_words", "runs"],
                )

    rows = docs.select(F.col(doc_id).alias("id"), "text")
    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs binary")


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs fall into each bucket; each task sends one row per bucket at most."""
    store = "<u2" if buckets <= 1 << 16 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column("runs"):
                uses += np.bincount(np.frombuffer(found.as_buffer(), store), minlength=buckets)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["bucket", "uses"])

    uses = np.zeros(buckets, np.int64)
    for row in runs.select("runs").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():
        uses[row["bucket"]] = row["uses"]
    return uses


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the corpus, one run added to each."""
    size, corpus_runs, target_runs = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1) * (corpus_runs + size) / ((s + 1) * (target_runs + size))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(corpus, target)], np.int64)


def weighted(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of :func:`hashed_runs` the number of runs and the rounded-down mean of their gains (0 without runs)."""
    store = "<u2" if len(gains) <= 1 << 16 else "<u4"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(r.as_buffer(), store) for r in batch.column("runs")]
            sizes = [len(f) for f in found]
            means = [int(gains[f].sum()) // n if n else 0 for f, n in zip(found, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(means, pa.int64())],
                ["id", "n_words", "n_features", "weight"],
            )

    return runs.mapInArrow(weigh, f"id {runs.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def ranked(scored: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Add ``rank`` to the ``percent`` highest scores of ``scored(id, score, eligible)``; ties go to smaller ids.

    Scores are whole numbers from a narrow range, so a table of how many rows lie
    above each score is small. Only rows with the same score are put in order
    together, and the noise in the scores keeps them from sharing one.
    """
    by_score = scored.where("eligible").groupBy(F.col("score").alias("level")).agg(F.count("*").alias("rows"))
    higher = Window.orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = by_score.select(
        "level", F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("above"),
        F.expr(f"sum(rows) OVER () * {percent} DIV 100").alias("wanted"),
    ).where("above < wanted")
    joined = scored.join(F.broadcast(levels), F.col("eligible") & (F.col("score") == F.col("level")), "left")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    rank = (F.col("above") + place).cast("long")
    near = joined.where("above is not null").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    far = joined.where("above is null").withColumn("rank", F.lit(None).cast("long"))
    return near.unionByName(far).drop("level", "above", "wanted")


def resample(
    docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """Weight, score and rank for every row of ``docs(doc_id, text)`` by its likeness to ``target(text)``.

    Returns doc_id, ``n_words``, ``n_features`` (runs of words), ``weight``,
    ``score`` and ``rank``: 1, 2, 3 ... for the drawn documents, which are
    ``percent`` of those with at least ``least_words`` words, and null for the
    others. A null text has no words; a document without words has weight 0. Rows
    that repeat an id each count and share its noise. Other columns are ignored.
    """
    runs = written(hashed_runs(docs, "doc_id", longest, buckets), "hashed-runs")
    wanted = hashed_runs(target.withColumn("id", F.lit(0)), "id", longest, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weighted(runs, gains).withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= least_words)
    return ranked(written(scored, "document-scores"), percent).select(F.col("id").alias("doc_id"), "n_words", "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` has drawn."""
    return docs.join(ranks.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")
