"""Language identification: known words first, then shorter and shorter character n-grams.

Training counts words and character n-grams per language in Spark. A word that
was seen often enough scores its log frequency in each language. Any other word
is scored from the inside: each position takes the longest n-gram of the model
that starts there, and every step to a shorter one costs a fixed discount.

What a language was never seen with scores the same in every language: a share
of its frequency in all of them together. So a language gains nothing from
having little training text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import written

UNKNOWN = "und"
#: Runs of letters; digits, underscores and signs are no evidence for a language.
LETTERS = re.compile(r"[^\W\d_]+")
MAX_GRAM = 4
#: Training texts used per language at most, and the words and n-grams of the model.
TEXTS_PER_LANGUAGE = 5_000
MOST_ENTRIES = 200_000
BACKOFF = math.log(0.4)
#: The part of the frequency in all languages that every language gets for each entry.
SHARED = 0.1
#: Added to the number of words of a language, so that a few words are weak evidence.
FEW_WORDS = 1000


def letter_words(text: str | None) -> list[str]:
    """The lower-cased letter runs of a text."""
    return LETTERS.findall((text or "").lower())


class WordScores(dict):
    """Row numbers of scored words; unseen words are scored when first asked for."""

    MOST_UNSEEN = 200_000

    def __init__(self, languages: list[str], words: dict[str, list[int]], grams: dict[str, list[int]]):
        super().__init__(zip(words, range(len(words))))
        self.languages, self.known = languages, len(words)
        size = len(languages)
        self.rows = self._log(words, size)
        self.grams, self.gram_rows = dict(zip(grams, range(len(grams)))), self._log(grams, size)
        total = np.sum(list(grams.values()), dtype=float)
        self.floor = np.full(size, -np.log(max(total, 2.0)) + 2 * BACKOFF)

    @staticmethod
    def _log(table: dict[str, list[int]], size: int) -> np.ndarray:
        counts = np.array(list(table.values()), dtype=np.float32).reshape(len(table), size)
        totals = counts.sum(axis=0, dtype=float)
        everywhere = counts.sum(axis=1, keepdims=True) / max(totals.sum(), 1.0)
        return np.log(counts / (totals + FEW_WORDS) + SHARED * everywhere).astype(np.float32)

    def score(self, word: str) -> np.ndarray:
        """Log score of an unseen word in every language, from its n-grams."""
        marked, found = f"<{word}>", []
        for at in range(len(marked) - 1):
            for size in range(MAX_GRAM, 0, -1):
                row = self.grams.get(marked[at : at + size]) if at + size <= len(marked) else None
                if row is not None:
                    found.append(self.gram_rows[row] + (MAX_GRAM - size) * BACKOFF)
                    break
            else:
                found.append(self.floor)
        return np.mean(found, axis=0)

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at >= len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty((16384, len(self.languages)), np.float32)])
        self.rows[at] = self.score(word)
        self[word] = at
        return at

    def forget(self) -> None:
        """Drop the unseen words remembered so far."""
        for word in [w for w, at in self.items() if at >= self.known]:
            del self[word]

    def classify(self, text: str | None) -> tuple[str, float]:
        """The best language and its share of the probability; no letters give ``und`` and 0."""
        words = letter_words(text)
        if not words or not self.languages or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        if len(self) > self.known + self.MOST_UNSEEN:
            self.forget()
        at = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        total = sum(self.rows[at[i : i + 65536]].sum(axis=0, dtype=float) for i in range(0, len(at), 65536))
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(1 / odds.sum())


def fit_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, most_entries: int = MOST_ENTRIES) -> WordScores:
    """Learn from ``labelled(text, lang)``; rows without a language or text are left out.

    About ``texts_per_language`` different whole texts of each language are used,
    chosen by a hash of the text; copies count once. Counting runs in Spark; the
    ``most_entries`` words and n-grams with the largest shares in any language make the model, which bounds
    what every task holds and leaves room for languages with little text. Languages without any are left out.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    texts = known.select("lang", F.xxhash64("text").alias("text_hash")).distinct()
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return WordScores([], {}, {})
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("entry"))
        .groupBy("lang", "entry")
        .count()
    )
    words = written(words, "language-words")
    spoken = {row["lang"]: row["n"] for row in words.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    ends = F.concat(F.lit("<"), "entry", F.lit(">"))

    def pieces(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(ends) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.substring(ends, at, F.lit(size)))

    grams = words.select("lang", "count", F.explode(F.flatten(F.array(*map(pieces, range(1, MAX_GRAM + 1))))).alias("entry"))
    grams = grams.groupBy("lang", "entry").agg(F.sum("count").alias("count"))
    tables = []
    for counts, least in ((words, 2), (grams, 1)):
        per_language = [F.sum(F.when(F.col("lang") == lang, F.col("count")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
        largest = F.greatest(F.lit(0.0), *[F.col(f"n{i}") / spoken.get(lang, 1) for i, lang in enumerate(languages)])
        rows = (
            counts.groupBy("entry").agg(F.sum("count").alias("total"), *per_language)
            .where(F.col("total") >= least)
            .orderBy(largest.desc(), "entry")
            .limit(most_entries // 4 if least == 1 else most_entries)
            .drop("total")
            .toPandas()
        )
        tables.append((rows["entry"], rows.drop(columns="entry").to_numpy(dtype=np.int64)))
    counted = sum(counts.sum(axis=0) for _, counts in tables) > 0
    languages = [lang for lang, some in zip(languages, counted) if some]
    return WordScores(languages, *[dict(zip(entries, counts[:, counted].tolist())) for entries, counts in tables])


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that is never trained on, chosen by their ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_language(docs: DataFrame, model: WordScores) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, judged from the whole ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0. Columns of
    these names that ``docs`` already has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.classify(t) for t in texts], columns=["lang", "score"])

    found = docs.select(F.struct("*").alias("row"), classified("text").alias("found"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return found.select(*kept, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
