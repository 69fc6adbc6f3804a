"""Identifiers written in groups or joined to their cue; all numbers are made up for the test."""

from __future__ import annotations

import random
import re
import time

from activity_segments.llm import personal_data


def test_grouped_and_joined_identifiers_are_found_whole(spark):
    texts = [f"tel: +49 171 23456{i}0 or ssn:+49 171 99456{i}0" for i in range(30)]
    cases = {
        "tel: 0171 2345678": ["0171 2345678"],
        "tel: 030 123 456, then 2024": ["030 123 456"],
        "tel: (030) 123-456.": ["(030) 123-456"],
        "tel: 030 / 123 456": ["030 / 123 456"],
        "tel:0171 2345678 home": ["0171 2345678"],
        "ssn:123-45-6789": ["123-45-6789"],
        "ssn=123-45-6789": [],
        "tel: 77123 10.0.0.1": ["77123"],
        "river 0171 2345678": [],
    }
    rows = list(enumerate([*texts, *cases]))
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    others = {r["doc_id"]: [m["value"] for m in r["other"]] for r in found}
    assert {text: others[i] for i, text in rows[len(texts):]} == cases
    assert all(text[m["start"] : m["end"]] == m["value"] for i, text in rows for r in found if r["doc_id"] == i for m in r["other"])


def _luhn(number: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


def _formats(text: str) -> str:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (pattern, right) in kinds.items() for m in re.finditer(pattern, text) if right(m))


def test_formats_equal_a_plain_search(spark):
    rng = random.Random(11)
    parts = ["4111 1111-1111 1111", "4111111111111112", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "a.b+c@d-e.example.org", "@x.y", "a@b", "+49 (171) 234-567",
             "+1 2", "é", "tel:", "\n", " ", ",", "7", "0012.01.1.1", "+", "x@y.z@w.v"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ". "]) for _ in range(rng.randrange(0, 40))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = personal_data.personal_data(rows).select("doc_id", personal_data.span_list(personal_data.KINDS[:-1])).collect()
    assert {r[0]: r[1] for r in found} == {i: _formats(t) for i, t in enumerate(texts)}


def test_many_numbers_in_one_text_take_little_time(spark):
    text = " ".join(f"host 10.1.{i % 250}.7 id {i + 1000}-{i}" for i in range(50_000))
    began = time.monotonic()
    found = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(found["ip"]) == 50_000 and time.monotonic() - began < 60
