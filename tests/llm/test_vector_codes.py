"""Vector codes against an exhaustive search with whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from activity_segments.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, of int"


def _rows(count: int = 260, size: int = 32) -> list[tuple]:
    rng = random.Random(5)
    vector = lambda: [float(np.float32(rng.gauss(0, 0.6))) for _ in range(size)]
    rows = [(i * 3, vector(), rng.choice([1, 2, None]), "c", 7) for i in range(count)]
    rows[4] = (*rows[4][:1], rows[3][1], *rows[4][2:])
    odd = [None, [None] + vector()[1:], [float("nan")] + vector()[1:], [float("-inf")] + vector()[1:]]
    return rows + [(-5 + i, v, 1, "c", 7) for i, v in enumerate(odd)] + [rows[9]]


def _exhaustive(rows, parts, entries, rounds):
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    longest = max(len(r[1]) for r in rows)
    width = max(1, -(-longest // parts))
    cut = []
    for _, vector, *_ in rows:
        whole = [math.floor(x * 256) for x in vector] + [0] * (width * parts - len(vector))
        cut.append([whole[p * width : (p + 1) * width] for p in range(parts)])
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for vector in cut:
                members[nearest(vector[p], book)[1]].append(vector[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found, by_label = [], defaultdict(int)
    for row, vector in zip(rows, cut):
        best = [nearest(part, book) for part, book in zip(vector, books)]
        found.append((row[0], row[2], "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best)))
        by_label[row[2]] += found[-1][3]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted(((*f, by_label[f[1]], digest) for f in found), key=str)


def _codes(spark, rows, **options):
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()
    return sorted(map(tuple, found), key=str)


def test_codes_equal_an_exhaustive_search(spark):
    rows = _rows()
    assert _codes(spark, rows) == _exhaustive(rows, 16, 64, 2)
    assert _codes(spark, rows, parts=3, entries=5, rounds=3) == _exhaustive(rows, 3, 5, 3)


def test_equal_average_search_keeps_ties(spark):
    # Whole-number vectors with many equal sums and distances.
    rng = random.Random(8)
    rows = [(i, [float(rng.randrange(-1, 2)) for _ in range(16 * 3)], i % 2, "c", 7) for i in range(150)]
    assert _codes(spark, rows, entries=40) == _exhaustive(rows, 16, 40, 2)


def test_few_short_and_very_large_vectors(spark):
    rows = [(1, [0.5] * 20, 1, "c", 7), (2, [], 1, "c", 7), (3, [1.5, -2.5], None, "c", 7), (4, [float(2**40)] + [0.25] * 3, 1, "c", 7)]
    assert _codes(spark, rows, entries=2) == _exhaustive(rows, 16, 2, 2)
    # An error that no long holds is given as the largest one.
    large = [(1, [3e38] * 16, 1, "c", 7), (2, [-3e38] * 16, 1, "c", 7), (3, [0.0] * 16, 2, "c", 7)]
    most = (1 << 63) - 1
    assert [r[3:5] for r in _codes(spark, large, entries=1)] == [(most, most), (most, most), (0, 0)]


def test_tables_without_usable_vectors_give_no_codes(spark):
    assert _codes(spark, []) == []
    assert _codes(spark, [(1, None, 1, "c", 7), (2, [float("nan")], 1, "c", 7)]) == []
