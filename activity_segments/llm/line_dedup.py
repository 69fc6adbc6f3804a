"""Delete passages of whole lines that repeat an earlier passage.

A passage is a run of lines with at least ``min_words`` words. Winnowing: from
every shortest such run that starts or ends at a line, the smallest line hash is
selected as a fingerprint, so any repeated passage is guaranteed to share one.
Runs whose fingerprint was selected at one position only are dropped at this point. The
positions of the others are joined by the hash of the whole run, in both directions from
each line, which extends matches to their full length without comparing pairs
of documents. The earliest occurrence stays; the lines of all later ones go. A
passage that repeats right after itself overlaps its own copies: those that
overlap the earliest occurrence don't count, so that one stays whole.

Everything runs as DataFrame operations. Documents come in the order of their
ids (those without an id last), so the result doesn't depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD, id_key, text_key, written

MIN_WORDS = 50
#: Words of 64 bits in a set that marks what may repeat; bounds what every task holds.
MARK_WORDS = 1 << 20


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges of ``docs(doc_id, text)`` that repeat an earlier passage.

    One row per document with any: its key (``id_key``, ``text_key``) and
    ``runs``, an array of (first, last) line numbers from 0, apart from each other.
    """
    lines = docs.where("text is not null").select(
        id_key().alias("id_key"), text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    words = F.size(F.regexp_extract_all("content", F.lit(WORD), F.lit(0)))
    lines = lines.select("id_key", "text_key", "line", words.alias("words"), F.xxhash64("content").alias("hash")).where("words > 0")
    # Repeated rows of one document count once.
    document = Window.partitionBy("id_key", "text_key")
    lines = lines.groupBy("id_key", "text_key", "line").agg(F.first("words").alias("words"), F.first("hash").alias("hash"))
    lines = lines.withColumn("through", F.sum("words").over(document.orderBy("line"))).withColumn("before", F.col("through") - F.col("words"))
    forward = document.orderBy("before").rangeBetween(0, min_words - 1)
    backward = document.orderBy("through").rangeBetween(1 - min_words, 0)

    def run(frame: Window) -> Column:
        return F.when(
            F.sum("words").over(frame) >= min_words,
            F.struct(
                F.min("line").over(frame).alias("first"),
                F.max("line").over(frame).alias("last"),
                F.min(F.struct("hash", "line")).over(frame).alias("selected"),
                F.hash(F.size(F.collect_list("hash").over(frame))).cast("long").bitwiseXOR(F.xxhash64(F.collect_list("hash").over(frame))).alias("run"),
            ),
        )

    runs = lines.select("id_key", "text_key", run(forward).alias("forward"), run(backward).alias("backward"))
    runs = runs.select("id_key", "text_key", F.explode(F.array_distinct(F.array_compact(F.array("forward", "backward")))).alias("own"))
    runs = runs.select("id_key", "text_key", "own.first", "own.last", "own.run", F.col("own.selected.hash").alias("fingerprint"), F.xxhash64("id_key", "text_key", "own.selected.line").alias("at"))
    runs = written(runs, "line-runs")
    shared = written(
        runs.groupBy("fingerprint").agg(F.min("at").alias("one"), F.max("at").alias("other")).where("one < other").select("fingerprint"), "line-fingerprints"
    )
    # Most runs occur once: their fingerprints aren't marked, and they need no shuffle to be dropped.
    runs = runs.join(F.broadcast(_marks(shared, "fingerprint")), _mark_word("fingerprint") == F.col("word")).where(F.col("bits").bitwiseAND(_mark_bit("fingerprint")) != 0)
    place = F.struct("id_key", "text_key", "first", "last")
    found = runs.join(shared, "fingerprint").select("id_key", "text_key", "first", "last", "run")
    earliest = written(found.groupBy("run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest"), "earliest-runs")
    overlaps = F.struct("id_key", "text_key") == F.struct("earliest.id_key", "earliest.text_key")
    overlaps &= F.col("first") <= F.col("earliest.last")
    later = found.join(earliest, "run").where((place > F.col("earliest")) & ~overlaps).select("id_key", "text_key", "first", "last").distinct()
    ordered = document.orderBy("first", "last")
    reach = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    island = later.withColumn("new", F.when(F.col("first") <= reach + 1, 0).otherwise(1)).withColumn("island", F.sum("new").over(ordered))
    merged = island.groupBy("id_key", "text_key", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.groupBy("id_key", "text_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _mark_word(key: str) -> Column:
    return F.pmod(key, F.lit(MARK_WORDS))


def _mark_bit(key: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST(pmod({key} div {MARK_WORDS}, 64) AS INT))")


def _marks(rows: DataFrame, key: str) -> DataFrame:
    """A bit set of the hashes ``key`` in ``rows`` as rows ``(word, bits)``, at most ``MARK_WORDS`` of them.

    A hash whose bit is not set is not in ``rows``, so what has it needs no shuffle to meet them.
    """
    return rows.groupBy(_mark_word(key).alias("word")).agg(F.bit_or(_mark_bit(key)).alias("bits"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later repeats of passages from the texts of ``docs(doc_id, text, ...)``.

    One row per row of ``docs``: the struct ``row`` with its columns, ``text``
    without the lines of repeated passages, and ``removed_lines``. Null texts
    stay null; a text whose lines all go becomes empty. Rows that repeat both
    id and text are the same document and all keep the same text.
    """
    runs = written(repeated_passages(docs, min_words), "repeated-passages")
    keyed = docs.select(F.struct("*").alias("row"), id_key().alias("id_key"), text_key().alias("text_key"))
    keyed = keyed.join(F.broadcast(_marks(runs, "text_key")), _mark_word("text_key") == F.col("word"), "left")
    marked = F.coalesce(F.col("bits").bitwiseAND(_mark_bit("text_key")) != 0, F.lit(False))
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda _, at: ~F.exists("runs", lambda r: at.between(r["first"], r["last"])))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    changed = keyed.where(marked).join(runs, ["id_key", "text_key"], "left").select(
        "row",
        F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("removed_lines"),
    )
    same = keyed.where(~marked).select("row", F.col("row.text").alias("text"), F.lit(0).cast("long").alias("removed_lines"))
    return changed.unionByName(same)
