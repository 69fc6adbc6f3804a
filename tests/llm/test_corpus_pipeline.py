"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, lang):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "river", "and", "stone", "walk", "home"]) for _ in range(60)) for _ in range(20)]
    texts += [texts[0], None, ""]
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_documents_without_labels_stay(spark):
    docs = _docs(spark, None)
    assert corpus_pipeline.identify_languages(spark, docs, "").count() == docs.count()


def test_every_filtering_stage_keeps_the_columns_and_clean_documents(spark, tmp_path):
    docs = _docs(spark, "en")
    spark.createDataFrame([(1, "an item about something else")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} >= set(range(1, 20))
