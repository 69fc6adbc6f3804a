"""Document quality from rules that vote, weighed by how accurate they prove to be.

Each rule looks at one measure of a text and votes good or bad, or abstains.
No rule decides alone. Expectation-maximisation over the votes of the whole
corpus estimates how often each rule votes either way on good and on bad texts,
and how many texts are good; the posterior probability of being good follows.

The corpus is measured once. Votes are then counted per combination, of which
there are at most 3 to the power of the number of rules whatever the corpus
size, and the estimate runs over these counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import WORD, written

#: Frequent short words of English, German, French and Spanish prose.
FUNCTION_WORDS = "the of and to in is that der die und das ist mit le la les et de des un el los que en del una".split()

#: Vote good, vote bad; a text that meets neither abstains.
RULES = {
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "symbols": ("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("10 * n_dup_lines <= n_lines", "10 * n_dup_lines > 3 * n_lines"),
    "repeated_words": ("10 * n_repeat_words <= n_words", "10 * n_repeat_words > 3 * n_words"),
    "capitals": ("10 * n_capitals <= 2 * word_chars", "10 * n_capitals > 5 * word_chars"),
    "function_words": ("10 * n_function_words >= n_words", "25 * n_function_words < n_words"),
}


def measured(docs: DataFrame) -> DataFrame:
    """Measures of every text of ``docs(doc_id, text)``; a null text measures as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    # Three-word windows as hashes whose lowest bits hold their position: equal windows sort together.
    bits = F.ceil(F.log2(F.size("words") + 2.0)).cast("int")
    rows = rows.withColumn("room", F.call_function("shiftleft", F.lit(1).cast("long"), bits))
    window = lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).bitwiseAND(-F.col("room")).bitwiseOR(at.cast("long"))
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), window)
    rows = rows.withColumn("windows", F.sort_array(windows))
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(F.lit(0), F.col("room") - 1), F.lit(False))
    again = F.filter("windows", lambda w, at: same(w, F.get("windows", at - 1)) | same(w, F.get("windows", at + 1)))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda w: w.bitwiseAND(F.col("room") - 1))))
    covered = F.transform("again", lambda place, at: F.least(F.lit(3), F.coalesce(F.get("again", at + 1) - place, F.lit(3))))
    long = lambda c, name: c.cast("long").alias(name)
    return rows.select(
        "doc_id",
        long(F.size("words"), "n_words"),
        long(F.length(F.array_join("words", "")), "word_chars"),
        long(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), "n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        long(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), "n_repeat_words"),
        long(F.size("lines"), "n_lines"),
        long(F.regexp_count("text", F.lit(r"\p{Lu}")), "n_capitals"),
        long(F.size(F.filter("words", lambda word: word.isin(FUNCTION_WORDS))), "n_function_words"),
    )


def votes(rules: dict[str, tuple[str, str]] = RULES) -> dict[str, Column]:
    """A column per rule: 1 good, 0 bad, null abstains."""
    return {name: F.when(F.expr(good), 1).when(F.expr(bad), 0) for name, (good, bad) in rules.items()}


#: What is believed before any text is seen: the share of good texts, and how often
#: a rule votes good on good and on bad texts. It weighs as much as PRIOR_SHARE of the corpus.
GOOD_SHARE, ON_GOOD, ON_BAD = 0.9, 0.98, 0.5
PRIOR_SHARE = 0.05


def estimate_accuracies(counts: list[tuple[tuple[int | None, ...], int]], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """The share of good texts, and per rule how often it votes good on good and on bad texts.

    ``counts`` lists each combination of votes with its number of texts.
    """
    rules = len(counts[0][0]) if counts else 0
    total = sum(n for _, n in counts)
    prior, rates = GOOD_SHARE, [(ON_GOOD, ON_BAD)] * rules
    for _ in range(rounds if counts else 0):
        good = [n * _posterior(prior, rates, combination) for combination, n in counts]
        texts = sum(good)
        updated = (texts + GOOD_SHARE * PRIOR_SHARE * total) / (total * (1 + PRIOR_SHARE))
        weights = PRIOR_SHARE * max(texts, 1.0), PRIOR_SHARE * max(total - texts, 1.0)
        fresh = []
        for rule in range(rules):
            seen = [(c[rule], g, n - g) for (c, n), g in zip(counts, good) if c[rule] is not None]
            on_good = (sum(g for v, g, _ in seen if v) + ON_GOOD * weights[0]) / (sum(g for _, g, _ in seen) + weights[0])
            on_bad = (sum(b for v, _, b in seen if v) + ON_BAD * weights[1]) / (sum(b for _, _, b in seen) + weights[1])
            fresh.append((on_good, on_bad))
        moved = abs(updated - prior) + sum(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(fresh, rates))
        prior, rates = updated, fresh
        if moved < 1e-7:
            break
    return prior, rates


def _posterior(prior: float, rates: list[tuple[float, float]], combination: tuple[int | None, ...]) -> float:
    odds = math.log(prior / (1 - prior))
    for vote, (good, bad) in zip(combination, rates):
        if vote is not None:
            odds += math.log(good / bad) if vote else math.log((1 - good) / (1 - bad))
    return 1 / (1 + math.exp(-odds))


def judged(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES, least: float = 0.5) -> DataFrame:
    """Measures, ``quality`` (the probability of being good) and verdicts for ``docs(doc_id, text)``.

    ``base_failed`` marks texts with fewer than 50 words or with over half of
    their words in repeated three-word windows. ``kept`` is false for these, else
    whether ``quality`` is at least ``least``. Repeated rows are judged alike.
    """
    rows = written(measured(docs), "measures")
    cast = votes(rules)
    table = rows.groupBy(*[v.alias(name) for name, v in cast.items()]).count().collect()
    prior, rates = estimate_accuracies([(tuple(r[name] for name in cast), r["count"]) for r in table])
    odds = F.lit(math.log(prior / (1 - prior)))
    for vote, (good, bad) in zip(cast.values(), rates):
        odds += F.when(vote == 1, math.log(good / bad)).when(vote == 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return rows.select("*", failed.alias("base_failed"), quality.alias("quality")).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
