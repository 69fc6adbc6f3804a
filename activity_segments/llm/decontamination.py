"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns the texts it reads into shards of word hashes and sorts the
word suffixes of a shard into a suffix array. Every suffix of every benchmark
item is looked up by binary search; the suffixes found start with the same
``window`` words. Overlapping finds join into the longest verbatim matches,
whose places are kept.

Only suffixes whose first words also occur together in the benchmark enter the
array: no other suffix can be found. The benchmark is spread to all tasks in
blocks of bounded size, each with a pass of its own, so its size is free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Bytes of text in one suffix array, and of benchmark text in one pass.
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 64 << 20

#: Word characters are digits, letters and everything beyond ASCII; A-Z become a-z, others 0.
_FOLD = np.zeros(256, dtype=np.uint8)
for _low, _high, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _FOLD[_low : _high + 1] = np.arange(_low, _high + 1) + _shift

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _FACTOR, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 bytes, and the byte at which each starts."""
    folded = _FOLD[octets]
    inside = np.r_[False, folded != 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    # A word is a number whose digits are its bytes; longer words take more rounds, each over fewer words.
    hashes = np.zeros(len(starts), dtype=np.uint64)
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    shorter = np.searchsorted(-sizes[order], -np.arange(1, min(int(sizes.max()), 64) + 1), side="right")
    for at, count in enumerate(shorter):
        live = order[:count]
        hashes[live] = (hashes[live] + folded[starts[live] + at]) * _FACTOR
        hashes[live] ^= hashes[live] >> np.uint64(29)
    for word in order[: np.searchsorted(-sizes[order], -64)]:  # very long words: the rest in one step each
        rest = folded[starts[word] + 64 : ends[word]].astype(np.uint64)
        hashes[word] += (rest * _powers(len(rest))).sum(dtype=np.uint64) * _FACTOR
    return hashes | np.uint64(1), starts


class Benchmark:
    """The distinct windows of a block of items, ready to be searched."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.window, self.ids = window, [item for item, _ in items]
        found: dict[bytes, set[int]] = {}
        for at, (_, text) in enumerate(items):
            words, _ = word_hashes(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8))
            big = words.astype(">u8")
            for start in range(len(big) - window + 1 if len(big) >= window else bool(len(big))):
                found.setdefault(big[start : start + window].tobytes(), set()).add(at)
        self.windows = sorted(found)
        self.items = [sorted(found[w]) for w in self.windows]
        lead = [np.frombuffer(w[:16], ">u8").astype(np.uint64) for w in self.windows]
        self.pairs = np.unique(np.array([self.pair(w[0], w[1]) for w in lead if len(w) > 1], dtype=np.uint64))
        self.singles = np.unique(np.array([w[0] for w in lead if len(w) == 1], dtype=np.uint64))
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.pairs >> np.uint64(42)] = True

    @staticmethod
    def pair(first, second):
        with np.errstate(over="ignore"):
            return (first ^ (second >> np.uint64(7))) * _FACTOR + second * np.uint64(0xC2B2AE3D27D4EB4F)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Positions whose first words also start a window."""
        pairs = self.pair(words[:-1], words[1:])
        at = np.flatnonzero(self.seen[pairs >> np.uint64(42)])
        at = at[np.isin(pairs[at], self.pairs)]
        if len(self.singles):
            at = np.union1d(at, np.flatnonzero(np.isin(words, self.singles)))
        return at

    def search(self, words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, int]]:
        """Where windows occur: (window, position, length); ``texts`` numbers the text of each word."""
        at = self.candidates(words)
        if not len(at):
            return []
        depth = np.arange(self.window)
        places = at[:, None] + depth
        inside = places < len(words)
        places[~inside] = 0
        inside &= texts[places] == texts[at][:, None]
        keys = np.ascontiguousarray(np.where(inside, words[places], np.uint64(0)).astype(">u8")).view(f"S{8 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        array = keys[order]
        low = np.searchsorted(array, np.array(self.windows, dtype=array.dtype), "left")
        full = np.array([w.ljust(8 * self.window, b"\xff") for w in self.windows], dtype=array.dtype)
        high = np.searchsorted(array, full, "right")
        return [(w, int(p), len(self.windows[w]) // 8) for w in np.flatnonzero(high > low) for p in at[order[low[w] : high[w]]]]


FOUND = "n_words long, n_hit long, items array<long>, match_starts array<long>, match_words array<long>"


def _match(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Look a block of the benchmark up in every text; finds of earlier blocks are in ``found``."""
    benchmark: Benchmark = shared.value
    for batch in batches:
        texts = batch.column("text")
        sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], dtype=np.int64)
        cuts, held = [0], 0
        for at, size in enumerate(sizes):
            held += size
            if held >= SHARD_BYTES:
                cuts.append(at + 1)
                held = 0
        for start, stop in zip(cuts, [*cuts[1:], len(sizes)]):
            if start == stop:
                continue
            shard = batch.slice(start, stop - start)
            octets = np.frombuffer(b"\0".join(t.as_buffer() if t.is_valid else b"" for t in shard.column("text")), np.uint8)
            words, starts = word_hashes(octets)
            bounds = np.r_[0, np.cumsum(sizes[start:stop] + 1)]
            first = np.searchsorted(starts, bounds)
            text_of = np.repeat(np.arange(stop - start), np.diff(first))
            finds: dict[int, list] = {}
            for window, place, length in benchmark.search(words, text_of) if len(words) > 1 or len(benchmark.singles) else []:
                finds.setdefault(int(text_of[place]), []).append((window, place, length))
            rows = []
            for at, before in enumerate(shard.column("found").to_pylist()):
                n_words = int(first[at + 1] - first[at])
                items, spans = set(before["items"] or ()) if before else set(), []
                if before:
                    spans = list(zip(before["match_starts"], before["match_words"]))
                for window, place, length in finds.get(at, ()):
                    items.update(benchmark.ids[i] for i in benchmark.items[window])
                    spans.append((place - int(first[at]), length))
                merged: list[list[int]] = []
                for begin, length in sorted(spans):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], begin + length)
                    else:
                        merged.append([begin, begin + length])
                rows.append({
                    "n_words": n_words, "n_hit": sum(b - a for a, b in merged), "items": sorted(items, key=lambda i: (i is None, i)),
                    "match_starts": [a for a, _ in merged], "match_words": [b - a for a, b in merged],
                })
            kind = batch.schema.field("found").type
            yield pa.RecordBatch.from_arrays([shard.column("row"), shard.column("text"), pa.array(rows, kind)], names=["row", "text", "found"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Longest verbatim matches between ``docs(text, ...)`` and ``benchmark(item_id, text)``.

    One row per row of ``docs`` with its columns ``keep`` (all by default) in the
    struct ``row``, and the struct ``found``: the text's words, the words inside
    matches, the ids of the items matched, and where each match starts and how
    many words it has. A match is at least ``window`` words long, or a whole
    item that has fewer. Null and empty texts and items have no words and match
    nothing. An item without an id counts as one item whose id is null.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kept = [F.col(c) for c in (docs.columns if keep is None else keep)]
    out = docs.select(F.struct(*kept).alias("row"), "text", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':', 1).replace(', ', ',').replace(' ', ':')}>").alias("found"))
    schema = out.schema
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in own.toLocalIterator()], window))
        out = out.mapInArrow(lambda batches, shared=shared: _match(batches, shared), schema)
    return out.select("row", "found")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no match with the benchmark."""
    return benchmark_matches(docs, benchmark, window).where("found.n_hit = 0").select("row.*")
