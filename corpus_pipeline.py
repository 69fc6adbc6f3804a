"""Turn a table of documents into packed training sequences.

The stages run in order; each writes its result as Parquet under the session's
shared folder, and the next one reads it back, so a run that loses executors
repeats at most the stage it is in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_segments.llm import decontamination, language_id, line_dedup, packing, simhash
from activity_segments.llm.tables import written

#: Probability below which a document's language counts as unknown.
LEAST_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are in one of the languages of the labelled ones; without labels, keep all."""
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    if not model.languages:
        return docs
    found = language_id.identify_language(docs, model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)
    return found.where(known).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of lines that an earlier document or line already has."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    found = line_dedup.remove_repeated_passages(docs)
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
