"""Verdicts on addresses must not depend on the size of the table; all pages are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from activity_segments.llm import url_filter


def test_clean_addresses_stay_allowed_when_pages_repeat(spark):
    kinds = [(host, lang) for host in ("river.example.com", "stone.example.org", "walks.example.net") for lang in ("en", "de", "es", "fr")]
    rows = [(i, f"http://{host}/{lang}/{i}", "<p>river stone walks home</p>") for i, (host, lang) in enumerate(kinds * 5)]
    rows += [(100 + i, f"http://casino.example.com/{lang}/{i}", "<p>casino bonus river</p>") for i, lang in enumerate(["en", "es", "fr"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for times in (1, 100):
        repeated = pages.crossJoin(spark.range(times).select(F.lit(0).alias("copy"))).drop("copy")
        found = url_filter.judge_urls(repeated).where("rule is null").select("host", "verdict").distinct().collect()
        assert {tuple(r) for r in found} == {("river.example.com", "allow"), ("stone.example.org", "allow"), ("casino.example.com", "block")}


def test_words_learned_from_pages_block_other_addresses(spark):
    clean = [(f"http://{site}.example.com/en/{i}", "<p>river stone walks home</p>") for i, site in enumerate(["river", "stone", "walks", "mellowbrookside"] * 40)]
    unwanted = [(f"http://glimmerjet.example.com/en/{i}", "<p>casino bonus casino glimmerjet</p>") for i in range(12)]
    long = "donaudampfschifffahrtsgesellschaft"
    unwanted += [(f"http://{long}river.example.com/en/{i}", f"<p>casino bonus {long}</p>") for i in range(12)]
    judged = [("http://glimmerjet.example.org/en/9", "<p>river</p>"), (f"http://{long}glimmerjet.example.org/en/9", "<p>river</p>")]
    rows = [(i, *row) for i, row in enumerate(clean + unwanted + judged)]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(len(rows))] == ["allow"] * len(clean) + ["block"] * (len(unwanted) + 2)
