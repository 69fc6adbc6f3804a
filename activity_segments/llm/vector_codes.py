"""Compress vectors to one byte for each part, with codebooks learned from all of them.

A vector is turned into whole numbers, ``floor(256 * x)`` for each component, and
cut into equal parts. Every part position has a codebook; a part is stored as the
number of its nearest entry. All arithmetic is exact, so codes don't depend on how
the rows are spread over tasks.

The nearest entry is found by equal-average search. A codebook is sorted by the sum
of its entries' components. The squared gap between two sums, divided by the number
of components, never exceeds the squared distance. A search therefore starts at the
part's own sum and goes outward on both sides until that bound strictly exceeds the
best distance found.

Only codebooks and their totals reach the driver: parts x entries x width numbers,
whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import small_side, written

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Components up to this size are computed with machine integers, larger ones with Python's.
MACHINE_SIZE = 1 << 24
LARGEST_LONG = (1 << 63) - 1


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & finite


def whole_numbers(vectors: pa.Array, width: int, parts: int = PARTS) -> np.ndarray:
    """``floor(256 * x)`` of a column of vectors, as rows x parts x width; short vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    if len(values) and np.abs(values).max() > MACHINE_SIZE:
        values = np.array([int(v) for v in values], object)
    else:
        values = values.astype(np.int64)
    rows = np.zeros((len(sizes), parts * width), values.dtype)
    rows[np.arange(parts * width) < sizes[:, None]] = values
    return rows.reshape(len(sizes), parts, width)


def nearest_entries(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest entry for every part; ties go to the lower number.

    ``rows`` is rows x parts x width, ``books`` parts x entries x width.
    """
    (count, parts, width), entries = rows.shape, books.shape[1]
    if books.dtype != rows.dtype:
        rows, books = rows.astype(object), books.astype(object)
    order = np.argsort(books.sum(axis=2), axis=1, kind="stable")
    books = np.take_along_axis(books, order[:, :, None], axis=1)
    book_sums, row_sums = books.sum(axis=2), rows.sum(axis=2)
    start = np.stack([np.searchsorted(book_sums[p], row_sums[:, p]) for p in range(parts)], axis=1).ravel()
    part = np.tile(np.arange(parts), count)
    flat, sums = rows.reshape(-1, width), row_sums.ravel()

    def distance(who: np.ndarray, place: np.ndarray) -> np.ndarray:
        gap = flat[who] - books[part[who], place]
        return (gap * gap).sum(axis=1)

    everyone = np.arange(len(flat))
    first = np.minimum(start, entries - 1)
    best, code = distance(everyone, first), order[part, first]
    searching = {-1: everyone, 1: everyone}
    for step in range(entries):
        for side, who in searching.items():
            place = start[who] + (step if side > 0 else -1 - step)
            inside = (place >= 0) & (place < entries)
            who, place = who[inside], place[inside]
            gap = sums[who] - book_sums[part[who], place]
            near = (gap * gap <= width * best[who]).astype(bool)
            who, place = who[near], place[near]
            searching[side] = who
            found, number = distance(who, place), order[part[who], place]
            better = ((found < best[who]) | ((found == best[who]) & (number < code[who]))).astype(bool)
            best[who[better]], code[who[better]] = found[better], number[better]
        if not any(len(who) for who in searching.values()):
            break
    return code.reshape(count, parts), best.reshape(count, parts)


def _totals(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums the parts nearest to each entry: one row per component of a used entry, in each task.

    Sums are split at 2^64, as very large components may exceed what one decimal holds.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros(books.shape, object), np.zeros((parts, entries), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column("vector"), width, parts)
            codes, _ = nearest_entries(rows, books)
            here = np.zeros(books.shape, rows.dtype)
            place = np.tile(np.arange(parts), (len(rows), 1))
            np.add.at(here, (place, codes), rows)
            np.add.at(uses, (place, codes), 1)
            sums += here.astype(object)
        cells = np.flatnonzero(np.repeat(uses.ravel(), width))
        found = [int(sums.flat[c]) for c in cells]
        number = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(cells, pa.int64()),
                pa.array(uses.ravel()[cells // width], pa.int64()),
                pa.array([Decimal(s >> 64) for s in found], number),
                pa.array([Decimal(s & (1 << 64) - 1) for s in found], number),
            ],
            ["cell", "uses", "high", "low"],
        )

    return add_up


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x width) for ``vectors(vec_id, vector)``.

    They start as the parts of the vectors with the smallest ids. Each round moves
    every entry to the rounded-down mean of the parts nearest to it; an entry
    without any stays. Vectors of different lengths are filled up with zeros to the
    longest, and to a length that ``parts`` divides. Fewer vectors than ``entries``
    give smaller codebooks.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    seeds = first.column("vector").combine_chunks()
    books = whole_numbers(seeds, width, parts).transpose(1, 0, 2)
    for _ in range(rounds if len(seeds) else 0):
        cells = vectors.select("vector").mapInArrow(_totals(books), "cell long, uses long, high decimal(38,0), low decimal(38,0)")
        books = books.copy()
        for row in cells.groupBy("cell").agg(F.sum("uses").alias("uses"), F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
            mean = ((int(row["high"]) << 64) + int(row["low"])) // row["uses"]
            if abs(mean) > MACHINE_SIZE and books.dtype != object:
                books = books.astype(object)
            books.reshape(-1)[row["cell"]] = mean
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``code`` (two hex digits a part) and ``error`` (summed squared distances) for ``vectors(vec_id, label, vector)``.

    An error beyond the largest long is given as that.
    """
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = nearest_entries(whole_numbers(batch.column("vector"), width, parts), books)
            errors = [min(int(e), LARGEST_LONG) for e in distances.sum(axis=1)]
            codes = [bytes(row).hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def codebooks_text(books: np.ndarray) -> str:
    """All components of all entries in order, comma-separated."""
    return ",".join(str(int(x)) for x in books.reshape(-1))


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes for every usable row of ``embeddings(vec_id, embedding, label)``; other columns are ignored.

    Returns vec_id, label, ``code``, ``error``, ``label_error`` (the error summed
    over rows with the same label, null being one) and ``codebooks_sha256``. Rows
    whose vector is null or holds a null or non-finite component are left out.
    Repeated rows each count. An empty table gives an empty result.
    """
    if entries > 256:
        raise ValueError(f"a code byte can tell 256 entries apart, not {entries}")
    vectors = embeddings.where(usable()).select("vec_id", "label", F.col("embedding").alias("vector"))
    books = fit_codebooks(vectors, parts, entries, rounds)
    codes = written(encode_vectors(vectors, books), "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST_LONG)).cast("long")
    labels = written(codes.groupBy(F.col("label").alias("of")).agg(total.alias("label_error")), "label-errors")
    return codes.join(small_side(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error",
        F.lit(hashlib.sha256(codebooks_text(books).encode()).hexdigest()).alias("codebooks_sha256"),
    )
