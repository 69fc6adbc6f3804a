"""Intermediate tables and document keys shared by the text operators.

A document is identified by its ``doc_id`` together with a hash of its text.
Rows that repeat both are one document and always get the same result; rows
that share only the id stay apart. The key never depends on partitioning, so a
task that is run again after a lost executor produces the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import work_folder

ASCII_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{ASCII_SPACE}]+"

#: Orders documents without an id after all others.
NO_ID = (1 << 63) - 1


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The lineage ends at the files, so passes that reuse the table read it
    rather than compute it again, also after executors are lost.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_key(doc_id: str = "doc_id") -> Column:
    """The document id as a number that is never null."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of the text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def small_side(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A written table of short rows as a join side: sent to all tasks only while it is small."""
    return F.broadcast(table) if table.count() <= most_rows else table
