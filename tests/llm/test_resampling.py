"""Importance resampling against direct hashing and sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from activity_segments.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank long, id string, weight long"


def _features(text, longest, buckets):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def _expected(docs, target, longest, buckets, percent, least=20, seed=2024):
    read = [(d, *_features(t, longest, buckets)) for d, t, *_ in docs]
    s, t = Counter(b for r in read for b in r[2]), Counter(b for text in target for b in _features(text, longest, buckets)[1])
    total = lambda c: sum(c.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    rows = []
    for doc_id, words, found in read:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    eligible = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = place
    return sorted(map(tuple, rows))


def _docs():
    rng = random.Random(2)
    words = ["River", "stone", "über", "Ünit", "naïve", "4th", "it's", "well-known", "　wide", "home", "x" * 40, "\x7f", "--"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [text(rng.randrange(0, 90)) for _ in range(120)] + [None, "", "...", "word " * 30000] + [text(40)] * 3
    return [(i, t, 1, "x", 2) for i, t in enumerate(texts)]


@pytest.mark.parametrize("longest,buckets,percent", [(1, 10_000, 10), (3, 10_000, 50), (2, 70_000, 100)])
def test_ranks_equal_direct_computation(spark, longest, buckets, percent):
    docs, target = _docs(), ["river stone home", None, "NAÏVE über, naïve; 4th river"]
    found = resampling.resample(
        spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame([(t, 1) for t in target], "text string, id int"),
        longest=longest, buckets=buckets, percent=percent,
    )
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _expected(docs, target, longest, buckets, percent)


def test_equal_scores_go_to_the_smaller_id(spark):
    rows = [(i, 5 if i % 3 else 9, i != 4) for i in range(12)]
    found = resampling.ranked(spark.createDataFrame(rows, "id long, score long, eligible boolean"), percent=60)
    ranks = {r["id"]: r["rank"] for r in found.collect()}
    assert [i for i, r in sorted(ranks.items(), key=lambda p: p[1] or 99) if r] == [0, 3, 6, 9, 1, 2]


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(_docs(), SCHEMA)
    ranks = resampling.resample(docs, docs)
    drawn = resampling.drawn_documents(docs, ranks)
    assert drawn.columns == docs.columns and drawn.count() == ranks.where("rank is not null").count() > 0


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(_docs(), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).count() == docs.count()
