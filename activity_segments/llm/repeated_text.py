"""Remove byte strings that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else. That asks, for every position, whether the suffix starting there
shares its first ``length`` bytes with another one. Sorting all suffixes would
answer it but moves every byte of the corpus many times, so only samples are
sorted first, as a difference cover does, and the rest follows from them:

1. *Sample.* Each string of ``length`` bytes marks its smallest ``GRAM``-byte
   piece. Equal strings mark the same piece at the same offset, wherever they
   lie, so one position in about seventy stands for all strings around it.
2. *Sort the samples by name.* A sample is named twice: by its piece, and by the
   whole text under the strings that marked it. Where a whole text occurs again,
   all its strings do. Where the piece occurs once, none does.
3. *Merge the remaining suffixes.* What is left are samples whose piece occurs
   again in other surroundings, at the ends of repeated passages. Their strings
   are sorted and neighbours compared.

Names are 64-bit hashes; two strings are taken as equal only when a piece and
a string hash agree. Copies are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import id_key, text_key, written

LENGTH = 200
GRAM = 64
#: Bytes looked at together; a longer text is taken in parts that overlap by a string.
SLICE = 1 << 21
#: Different surroundings of one piece up to which one task compares their strings.
CROWD = 20_000

_FACTOR = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, dtype=np.uint64)
SAMPLES = "id_key long, text_key long, first int, strings short, before short, piece long, whole long"


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor and of its inverse, modulo 2 to the 64."""
    tables = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        table = np.full(count, factor, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


class Hashes:
    """Hashes of any stretch of some bytes, equal for equal stretches."""

    def __init__(self, octets: np.ndarray):
        room = max(SLICE * 2, 1 << int(len(octets)).bit_length())
        up, self.down = _powers(room)
        self.sums = np.zeros(len(octets) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[octets] * up[: len(octets)], out=self.sums[1:])

    def at(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[stop] - self.sums[start]) * self.down[: len(self.sums)][start]
        found ^= found >> np.uint64(31)
        found *= _MIX
        return found ^ (found >> np.uint64(29))


def _sampled(octets: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...] | None:
    """Samples of the texts that end at ``ends``: text, first string, strings, offset, piece, whole."""
    strings, width = len(octets) - length + 1, length - GRAM + 1
    if strings < 1:
        return None
    hashes = Hashes(octets)
    pieces = len(octets) - GRAM + 1
    place = np.uint64((1 << 23) - 1)
    ranked = hashes.at(slice(0, pieces), slice(GRAM, None)) & ~place | np.arange(pieces, dtype=np.uint64)
    blocks = np.concatenate([ranked, np.full(-pieces % width + width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    marked = (np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings]) & place).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))[:strings]
    inside = np.flatnonzero(np.arange(strings) + length <= ends[text])
    if not len(inside):
        return None
    marked, text = marked[inside], text[inside]
    change = np.flatnonzero(np.r_[True, (marked[1:] != marked[:-1]) | (text[1:] != text[:-1])])
    first, last, at = inside[change], inside[np.r_[change[1:] - 1, len(inside) - 1]], marked[change]
    shape = ((at - first) << 16 | (last - first)).astype(np.uint64)
    whole = (hashes.at(first, last + length) ^ shape) * _MIX
    return text[change], first, last - first + 1, at - first, hashes.at(at, at + GRAM), whole


def _samples(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in SAMPLES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.int16(), pa.int64(), pa.int64()]

    def sampled(parts: list[tuple[int, int, int, memoryview]]) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum([len(p[3]) for p in parts])
        found = _sampled(np.frombuffer(b"".join(p[3] for p in parts), np.uint8), ends, length)
        if found is None:
            return
        text, first, strings, before, piece, whole = found
        start = np.r_[0, ends[:-1]] - np.array([p[2] for p in parts])
        ids, keys = (np.array([p[i] for p in parts], dtype=np.int64)[text] for i in (0, 1))
        columns = ids, keys, first - start[text], strings, before, piece.view(np.int64), whole.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        parts, held = [], 0
        for own, key, text in zip(batch.column("id_key").to_pylist(), batch.column("text_key").to_pylist(), batch.column("text")):
            octets = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            for start in range(0, max(1, len(octets) - length + 1), SLICE):
                parts.append((own, key, start, octets[start : start + SLICE + length - 1]))
                held += len(parts[-1][3])
                if held >= SLICE:
                    yield from sampled(parts)
                    parts, held = [], 0
        if parts:
            yield from sampled(parts)


SURROUNDINGS = "piece long, id_key long, text_key long, first int, strings short, before short, crowded boolean, content binary"


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the bytes under the strings of every open sample out of its text."""
    for batch in batches:
        rows = []
        for row in zip(batch.column("id_key").to_pylist(), batch.column("text_key").to_pylist(), batch.column("text"), batch.column("open").to_pylist()):
            octets = row[2].as_buffer()
            for s in row[3]:
                content = octets[s["first"] : s["first"] + s["strings"] - 1 + length].to_pybytes()
                rows.append((s["piece"], row[0], row[1], s["first"], s["strings"], s["before"], s["crowded"], content))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.int16(), pa.bool_(), pa.binary()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in SURROUNDINGS.split(", ")])


def _strings(table: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string in the surroundings: its row, its number in the row, and a hash with its offset to the piece."""
    count, before = (table.column(c).to_numpy().astype(np.int64) for c in ("strings", "before"))
    sizes = count + length - 1
    hashes = Hashes(np.frombuffer(b"".join(table.column("content").to_pylist()), np.uint8))
    row = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = (np.cumsum(sizes) - sizes)[row] + number
    return row, number, hashes.at(start, start + length) ^ (number - before[row]).astype(np.uint64)


RUNS = "id_key long, text_key long, first long, last long"


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the strings around each piece and compare neighbours; rows arrive sorted by piece.

    Yields for every sample its first and last string that occur again. Both
    cover the piece, so together they cover every byte of those between them.
    """

    def merged(table: pa.Table) -> pa.RecordBatch:
        row, number, name = _strings(table, length)
        piece = table.column("piece").to_numpy()[row]
        order = np.lexsort((name, piece))
        same = (name[order][1:] == name[order][:-1]) & (piece[order][1:] == piece[order][:-1])
        again = np.zeros(len(row), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        row, number = row[again], number[again]
        rows, start = np.unique(row, return_index=True)
        end = np.r_[start[1:], len(row)] - 1 if len(rows) else start
        first = table.column("first").to_numpy()[rows].astype(np.int64)
        keys = [table.column(c).to_numpy()[rows] for c in ("id_key", "text_key")]
        columns = *keys, first + number[start], first + number[end]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id_key", "text_key", "first", "last"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces = batch.column("piece").to_numpy()
        cut = int(np.flatnonzero(pieces == pieces[-1])[0])  # the last piece may go on in the next batch
        if cut:
            yield merged(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield merged(pa.Table.from_batches(held))


def _named(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per string around a piece, with its name."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            row, number, name = _strings(part, length)
            first = part.column("first").to_numpy().astype(np.int64)[row]
            keys = [part.column(c).to_numpy()[row] for c in ("piece", "id_key", "text_key")]
            columns = *keys, first, first + number, name.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["piece", "id_key", "text_key", "sample", "at", "name"])


def _crowded_runs(cut: DataFrame, length: int) -> DataFrame:
    """As ``_merge``, for pieces with too many surroundings for one task: string by string."""
    strings = written(cut.mapInArrow(lambda batches: _named(batches, length), "piece long, id_key long, text_key long, sample long, at long, name long"), "crowded-strings")
    again = written(strings.groupBy("piece", "name").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "crowded-names")
    found = strings.join(again, ["piece", "name"]).groupBy("id_key", "text_key", "piece", "sample")
    return found.agg(F.min("at").alias("first"), F.max("at").alias("last")).select("id_key", "text_key", "first", "last")


def repeated_strings(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Where strings of ``length`` bytes in ``docs(doc_id, text)`` occur more than once.

    One row per document with any: ``id_key``, ``text_key`` and ``runs``, an
    array of the (first, last) byte at which such strings start. Between the two
    of a run every byte is covered by a repeated string.
    """
    keyed = docs.where("text is not null").select(id_key().alias("id_key"), text_key().alias("text_key"), "text")
    samples = written(keyed.mapInArrow(lambda batches: _samples(batches, length), SAMPLES), "samples")
    spread = samples.groupBy("piece").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    shared = spread.where("n > 1").select("piece", (F.col("low") != F.col("high")).alias("open"), (F.col("n") > crowd).alias("crowded"))
    found = written(samples.join(written(shared, "shared-pieces"), "piece"), "shared-samples")
    one = F.min(F.struct("id_key", "text_key", "first", "strings", "before", "crowded")).alias("one")
    wholes = written(found.where("open").groupBy("piece", "whole").agg(F.count("*").alias("copies"), one), "surroundings")
    last = (F.col("first") + F.col("strings") - 1).cast("long").alias("last")
    place = ["id_key", "text_key", F.col("first").cast("long").alias("first"), last]
    copied = found.where("not open").select(*place).unionByName(
        found.where("open").join(wholes.where("copies > 1").select("piece", "whole"), ["piece", "whole"]).select(*place)
    )
    opened = wholes.select("piece", "one.*").groupBy("id_key", "text_key").agg(
        F.collect_list(F.struct("piece", "first", "strings", "before", "crowded")).alias("open")
    )
    cut = keyed.join(opened, ["id_key", "text_key"]).mapInArrow(lambda batches: _cut(batches, length), SURROUNDINGS)
    cut = written(cut, "cut-texts")
    few = cut.where("not crowded").repartition("piece").sortWithinPartitions("piece")
    runs = copied.unionByName(few.mapInArrow(lambda batches: _merge(batches, length), RUNS)).unionByName(_crowded_runs(cut.where("crowded"), length))
    return runs.groupBy("id_key", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


KEPT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept, sizes = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            octets = text.as_buffer().to_pybytes() if text.is_valid else b""
            merged: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"]) for r in runs.as_py() or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last + length)
                else:
                    merged.append([first, last + length])
            edges = [0, *(edge for span in merged for edge in span), len(octets)]
            kept.append(b"".join(octets[a:b] for a, b in zip(edges[::2], edges[1::2])) if merged else octets)
            spans.append([{"start": a, "end": b} for a, b in merged])
            sizes.append(len(octets))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` inside a string of ``length`` bytes that occurs again.

    One row per row of ``docs``: ``doc_id``, the size of its text in UTF-8,
    the removed ``spans`` (start and exclusive end, apart from each other), and
    the ``kept`` bytes, which may cut characters. All occurrences go, the first
    included; they may overlap and lie in one text, never across two. Null texts
    count as empty. Repeated rows are copies of each other.
    """
    if not GRAM < length < (1 << 15):
        raise ValueError(f"length must be over {GRAM} and under {1 << 15}")
    runs = written(repeated_strings(docs, length, crowd), "repeated-runs")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", id_key().alias("id_key"), text_key().alias("text_key"))
    return keyed.join(runs, ["id_key", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(lambda batches: _remove(batches, length), KEPT)
