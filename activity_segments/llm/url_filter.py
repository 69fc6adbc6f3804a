"""Judge web addresses: rules first, then the words in the host name and path.

Host names often run words together. A unigram Viterbi search splits each name
into the most probable words, with word frequencies counted over the text of
the crawled pages. A multinomial naive Bayes model over the words of host and
path judges the rest. It learns how the addresses of pages with unwanted words
differ from those of other pages. The rules take no part in that: what they say
of a registry or language holds only where they fit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import written

#: (host suffix, start of the path, verdict); the longest rule that fits decides.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

#: Words in host names and paths that mark unwanted sites.
UNWANTED = "adult bet bets betting bonus casino cheap crack credit dating farm free gambling jackpot loan loans lottery pills poker porn replica sex slots spam viagra warez win xxx".split()
#: Share of all words in unwanted addresses that each unwanted word has at least.
UNWANTED_SHARE = 0.1
#: Words with a smaller share than this of the words in addresses say little.
RARE_SHARE = 0.001

#: Log-odds for blocking beyond which the model blocks: nine to one.
BLOCK_ODDS = math.log(9)

#: Tokens are hashed to this many features, which bounds the model.
FEATURES = 1 << 16
#: The longest part between dots that a host name may have.
LONGEST_WORD = 63


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_verdict(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The rule that decides an address, written like ``net/``, and its verdict; both null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for suffix, start, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(start)
        name, verdict = F.when(fits, suffix + start).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def page_words(pages: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in the text of ``pages(html)``, mark-up left out."""
    text = F.regexp_replace(F.lower("html"), r"<[^>]*+>", " ")
    return pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))


def viterbi_words(name: str, uses: dict[str, int], total: float) -> list[str]:
    """Split a name into its most probable words; unknown stretches cost ten times more per letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            known = uses.get(word, 0)
            score = math.log(known / total) if known else -math.log(total) - 2.3 * len(word)
            options.append((best[start][0] + score, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split the distinct ``name`` values of ``names`` into words, with frequencies from ``words(word, uses)``.

    Each name meets only the frequencies of its own substrings, so no task
    holds the vocabulary.
    """
    total = (words.agg(F.sum("uses")).first()[0] or 0) + 2.0 * len(UNWANTED) + 1
    starts = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(starts, lambda s: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - s + 1)), lambda size: F.substring(F.col("name"), s, size)
    )))
    unwanted = names.sparkSession.createDataFrame([(w, max(2, int(total * 1e-5))) for w in UNWANTED], "word string, uses long")
    known = words.unionByName(unwanted).groupBy("word").agg(F.sum("uses").alias("uses"))
    found = names.where("name <> ''").select("name", F.explode(F.array_distinct(parts)).alias("word")).join(known, "word")
    found = found.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "uses"))).alias("uses"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, uses: pd.Series) -> pd.Series:
        return pd.Series([viterbi_words(n, dict(u) if u is not None else {}, total) for n, u in zip(names, uses)])

    return names.join(found, "name", "left").select("name", split("name", "uses").alias("words"))


def features(words: Column) -> Column:
    """Feature numbers of an array of words; each unwanted word has its own, in the order of the list."""
    hashed = lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES - len(UNWANTED))) + len(UNWANTED)
    place = lambda w: F.array_position(F.lit(UNWANTED), w)
    return F.transform(words, lambda w: F.when(w.isin(UNWANTED), place(w) - 1).otherwise(hashed(w)).cast("int"))


def unwanted_text(html: Column) -> Column:
    """Whether over one in a hundred words of a page's text is unwanted, not counting one by chance."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(html), r"<[^>]*+>", " "), F.lit(r"\p{L}+"), F.lit(0))
    return F.coalesce(F.size(F.filter(words, lambda w: w.isin(UNWANTED))) * 100 > F.size(words) + 100, F.lit(False))


def fit_weights(labelled: DataFrame) -> np.ndarray:
    """Naive Bayes log-odds for blocking, per feature, from ``labelled(features, unwanted)``.

    Both kinds count as equally likely beforehand. Only shares of the words
    count, so a table and its repetition give the same weights.
    """
    one = lambda kind: F.sum((F.col("unwanted") == kind).cast("long"))
    rows = labelled.select("unwanted", F.explode("features").alias("feature")).groupBy("feature").agg(one(True).alias("bad"), one(False).alias("good")).collect()
    counts = np.zeros((2, FEATURES))
    for row in rows:
        counts[:, row["feature"]] = row["bad"], row["good"]
    totals = counts.sum(axis=1, keepdims=True)
    # With pages of one kind only there is nothing to compare.
    shares = counts / totals if totals.all() else np.zeros_like(counts)
    shares[0, : len(UNWANTED)] = np.maximum(shares[0, : len(UNWANTED)], UNWANTED_SHARE)
    return np.log(shares[0] + RARE_SHARE) - np.log(shares[1] + RARE_SHARE)


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages(page_id, url, html)``.

    ``verdict`` is ``block`` or ``allow``: the rule's where one fits, else the
    model's. ``odds`` is the model's log-odds for blocking. An address without
    words, null ones included, has odds 0 and is allowed unless a rule fits.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), unwanted_text(F.col("html")).alias("unwanted"))
    hosts = written(rows.where("host <> ''").select("host").distinct(), "hosts")
    # The last label of a host is a registry, not a word of the site.
    labels = F.regexp_extract_all(F.regexp_replace("host", r"\.[^.]*$", ""), F.lit(r"\p{L}+"), F.lit(0))
    named = hosts.select("host", F.explode(labels).alias("name"))
    split = segmented_names(written(named.select("name").distinct(), "names"), written(page_words(pages), "page-words"))
    words = written(named.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")), "host-words")
    path_words = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), F.lit(0))
    name, verdict = rule_verdict(F.col("host"), F.col("path"), rules)
    tokens = F.concat(F.coalesce("words", F.array().cast("array<string>")), path_words)
    rows = rows.join(words, "host", "left").select(
        "page_id", "host", "path", name.alias("rule"), verdict.alias("decided"), features(tokens).alias("features"),
        (F.col("unwanted") | F.arrays_overlap(tokens, F.lit(UNWANTED))).alias("unwanted"),
    )
    weights = pages.sparkSession.sparkContext.broadcast(fit_weights(rows))

    @F.pandas_udf("double")
    def odds(found: pd.Series) -> pd.Series:
        return pd.Series([float(weights.value[f].sum()) if len(f) else 0.0 for f in found])

    judged = rows.withColumn("odds", odds("features"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", F.when(F.col("odds") > BLOCK_ODDS, "block").otherwise("allow")).alias("verdict"), "odds")
