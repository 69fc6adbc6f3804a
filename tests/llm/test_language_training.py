"""Languages with little, no or much repeated training text; all texts are made up for the test."""

from __future__ import annotations

import random

from activity_segments.llm import language_id

WORDS = {"en": "the river and stone walk home with water", "de": "der fluss und stein geht nach hause wasser"}


def _text(rng: random.Random, lang: str) -> str:
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(30))


def test_languages_with_few_or_no_words_win_nothing(spark):
    rng = random.Random(7)
    train = [(_text(rng, lang), lang) for lang in WORDS for _ in range(40)]
    train += [("zork blan zork", "tiny"), ("the river", "stray"), ("", "empty"), ("12 !?", "signs")]
    model = language_id.fit_language_model(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == ["de", "en", "stray", "tiny"]
    for lang in WORDS:
        assert all(model.classify(_text(rng, lang) + " xylo")[0] == lang for _ in range(20))
    assert model.classify("zork blan")[0] == "tiny"


def test_copies_do_not_keep_a_language_out_of_the_sample(spark):
    rng = random.Random(8)
    train = [(_text(rng, "en"), "en") for _ in range(40)] + [(text, "de") for text in [_text(rng, "de"), _text(rng, "de")] for _ in range(2000)]
    model = language_id.fit_language_model(spark.createDataFrame(train, "text string, lang string"), texts_per_language=20)
    assert model.languages == ["de", "en"]
    assert all(model.classify(_text(rng, lang))[0] == lang for lang in WORDS)


def test_a_language_with_little_text_stays_in_a_small_model(spark):
    rng = random.Random(9)
    many = [" ".join(f"{a}{b}{c}" for c in "aeiou" for _ in range(6)) for a in "bdfgklmn" for b in "rstv"]
    train = [(" ".join(rng.choice(many).split()[:20]), "en") for _ in range(300)] + [("zork blan zork blan", "tiny")]
    model = language_id.fit_language_model(spark.createDataFrame(train, "text string, lang string"), most_entries=40)
    assert model.languages == ["en", "tiny"] and model.classify("blan zork")[0] == "tiny"
