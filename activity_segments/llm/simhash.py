"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Each text becomes a 64-bit fingerprint: the majority, bit by bit, over the
hashes of its word shingles. Two fingerprints are linked when few bits differ.

Links are found without comparing all pairs. A fingerprint has two 32-bit
segments; of two fingerprints within four bits, one segment differs in at most
two. Both sides enter every key within one bit of each segment into a table, so
such a pair meets at the key half-way between them. Only keys with several
fingerprints are looked at again, and there the complete distance decides.

A key under which very many fingerprints meet (a large family of near copies)
is not compared pair by pair: its fingerprints are entered under every 64-bit
value within two bits. All fingerprints at one such value are within four bits
of each other, so linking each to the smallest is exact and linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import NO_ID, id_key, small_side, text_key, written

BITS = 64
#: Fingerprints under one key above which pairs are no longer compared directly.
DENSE_KEY = 1000


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint as an unsigned integer; no words give zero.

    A-Z are lower-cased, words are split at ASCII white space, and a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    count = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:count], ends[min(shingle_words, len(words)) - 1 :])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype="<u8", count=count)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, 1 << 14):
        octets = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def _near_edges(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints under each key; rows arrive sorted by key, equal keys together."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits
        a, b = [prints[pairs[near]]], [prints[pairs[near] + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = prints[start : start + size]
            close = np.bitwise_count(own[:, None] ^ own[None, :]) <= max_bits
            label = np.arange(size)
            while True:
                least = np.where(close, label[None, :], size).min(axis=1)
                if (least == label).all():
                    break
                label = least
            a.append(own[label])
            b.append(own)
        a, b = (np.concatenate(x).view(np.int64) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    rest_keys, rest = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.r_[rest_keys, batch.column("key").to_numpy()]
        prints = np.r_[rest, batch.column("fingerprint").to_numpy().view(np.uint64)]
        if not len(keys):
            continue
        last = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
        if last:
            yield linked(keys[:last], prints[:last])
        rest_keys, rest = keys[last:], prints[last:]
    if len(rest_keys):
        yield linked(rest_keys, rest)


def _ball(value: Column, radius: int, bits: int = BITS) -> Column:
    """All numbers within ``radius`` (1 or 2) flipped bits of ``value``."""
    single = [1 << i for i in range(bits)]
    masks = [0, *single]
    if radius == 2:
        masks += [a | b for i, a in enumerate(single) for b in single[:i]]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.array(*map(F.lit, signed)), value.bitwiseXOR)


def _dense_edges(prints: DataFrame, radius: int) -> DataFrame:
    """Link each fingerprint to the smallest one at every value within ``radius`` bits of it."""
    near = prints.select("fingerprint", F.explode(_ball(F.col("fingerprint"), radius)).alias("value"))
    least = written(near.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1"), "least")
    return near.join(least, "value").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def near_fingerprints(prints: DataFrame, max_bits: int = 4, dense_key: int = DENSE_KEY) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` (0, 2 or 4).

    The edges have the same connected components as the graph of all links.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.lit(1 << 32))
    keyed = prints.select("fingerprint", F.explode(F.concat(_ball(low, 1, 32), _ball(high, 1, 32))).alias("key"))
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("prints")).where("prints > 1"), "shared-keys")
    met = written(keyed.join(small_side(shared), "key"), "met-keys")
    sparse = (
        met.where(F.col("prints") <= dense_key)
        .select("key", "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _near_edges(batches, max_bits), "a long, b long")
    )
    dense = met.where(F.col("prints") > dense_key).select("fingerprint").distinct()
    return sparse.unionByName(_dense_edges(dense, max_bits // 2)).distinct()


def _components(docs: DataFrame, shingle_words: int, max_bits: int, dense_key: int) -> DataFrame:
    """Key, id and fingerprint of every row, with the key of the first document of its component."""
    marked = docs.select("doc_id", id_key().alias("id_key"), text_key().alias("text_key"), simhash(F.col("text"), shingle_words).alias("fingerprint"))
    marked = written(marked, "fingerprints")
    prints = written(marked.groupBy("fingerprint").agg(F.min(F.struct("id_key", "text_key")).alias("least")), "distinct-fingerprints")
    labels = connected_components(near_fingerprints(prints, max_bits, dense_key))
    labelled = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = labelled.groupBy("label").agg(F.min("least").alias("component"))
    joined = labelled.join(least, "label").select("fingerprint", "component")
    first = prints.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("component", "least").alias("first"))
    return marked.join(written(first, "components"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, dense_key: int = DENSE_KEY) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` that a chain of links reaches, the document's own included; it
    is null only where no document of the component has an id. Null and blank
    texts have fingerprint zero and are linked like any other.
    """
    found = _components(docs, shingle_words, max_bits, dense_key)
    component = F.nullif(F.col("first.id_key"), F.lit(NO_ID))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), component.alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, dense_key: int = DENSE_KEY) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: that with the smallest ``doc_id``.

    Columns stay as they are. Documents without an id stay only where no other
    of their component has one. Of repeated rows one stays.
    """
    found = _components(docs, shingle_words, max_bits, dense_key)
    first = written(found.select("first.*").distinct(), "first-documents")
    keyed = docs.select(F.struct("*").alias("row"), id_key().alias("id_key"), text_key().alias("text_key"))
    kept = keyed.join(first, ["id_key", "text_key"]).groupBy("id_key", "text_key").agg(F.first("row").alias("row"))
    return kept.select("row.*")
