"""Jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark``.

Each takes a Spark session and the folder and returns one row per document,
page or piece with a compact digest of what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination, language_id, line_dedup, main_text, packing, personal_data, quality, repeated_text, resampling, simhash, url_filter,
    vector_codes, warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    docs = _table(spark, folder, "documents")
    found = decontamination.benchmark_matches(docs, _table(spark, folder, "benchmark"), keep=["doc_id"])
    ids = F.array_sort(F.transform(F.array_compact("found.items"), lambda i: i.cast("string")))
    return found.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language_id.held_out()
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of passages that an earlier document or line already has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs).select("row.doc_id", "text", "removed_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping."""
    return quality.judged(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    found = personal_data.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    formats = personal_data.FORMATS
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in formats],
        F.sha2(personal_data.span_list(formats), 256).alias("base_sha256"),
        personal_data.span_list().alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block and which to allow, judged by their addresses."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC records and list what the archives hold."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    records = warc.read_records(spark, warc.write_archives(pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without strings of 200 bytes that occur more than once."""
    found = repeated_text.remove_repeated_strings(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as one byte a part, with the error that this brings."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings")).drop("label")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document looks like the benchmark, and the tenth drawn by that."""
    ranks = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
