"""Line deduplication against a search through all passages; the texts are made up for the test."""

from __future__ import annotations

import random

from activity_segments.llm import line_dedup

LEAST = 12


def _passages(lines: list[str]) -> set[tuple[int, int]]:
    """The shortest runs with enough words that start or end at each line with a word."""
    full = [i for i, line in enumerate(lines) if line.split()]
    found = set()
    for a in range(len(full)):
        for step in (1, -1):
            words, b = 0, a
            while 0 <= b < len(full) and words < LEAST:
                words += len(lines[full[b]].split())
                b += step
            if words >= LEAST:
                found.add(tuple(sorted((full[a], full[b - step]))))
    return found


def _expected(texts: list[str]) -> list[str]:
    places = {}
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        for first, last in sorted(_passages(lines)):
            content = tuple(line for line in lines[first : last + 1] if line.split())
            places.setdefault(content, []).append((doc, first, last))
    gone = set()
    for (doc, _, end), *later in map(sorted, places.values()):
        gone |= {(d, line) for d, first, last in later if d != doc or first > end for line in range(first, last + 1)}
    return ["\n".join(line for at, line in enumerate(text.split("\n")) if (doc, at) not in gone) for doc, text in enumerate(texts)]


def test_passages_equal_a_full_search(spark):
    rng = random.Random(5)
    lines = ["one two three", "four", "five six seven eight nine", "", "ten eleven", "twelve " * 13, "a b c d"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14))) for _ in range(60)]
    texts += ["same line again\n" * 40, "\n".join(["x y z", "u v"] * 20), "b c d e f g\n" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["row"]["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(docs, LEAST).collect()}
    assert [found[i] for i in range(len(texts))] == _expected(texts)


def test_a_line_repeated_on_end_keeps_its_first_passage(spark):
    docs = spark.createDataFrame([(1, "five words on this line\n" * 40)], "doc_id long, text string")
    kept = line_dedup.remove_repeated_passages(docs, 50).first()["text"]
    assert kept.count("five words") == 10
