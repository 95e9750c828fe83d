"""Exact deduplication by recipes of content-defined chunks.

A text is cut at the first sentence or line end after a minimum length, so a
cut depends on the content around it and not on its distance from the start.
Chunks get 128-bit identifiers, which are verified: the distinct chunks are
compared in full, and no two may share an identifier.  From then on a document
is its recipe, the ordered list of its chunk identifiers.  Texts are equal
exactly when their recipes are, so long documents are never moved to be
compared.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadcluster.llm.rows import keep_rows, text_key, text_or_empty

# A chunk ends at the first sentence or line end beyond 512 characters, or at
# 8192 characters where there is none; the last chunk takes what is left.
CHUNK_PATTERN = r"(?s).{512,8192}?[\n.!?]|.{1,8192}"


def text_chunks() -> Column:
    """The text as the ordered array of its chunks; empty for an empty text."""
    return F.regexp_extract_all(text_or_empty(), F.lit(CHUNK_PATTERN), F.lit(0))


def chunk_id(chunk: Column, salt: int, bits: int = 128) -> Column:
    """The identifier of a chunk: the first ``bits`` bits of a salted digest."""
    return F.unhex(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), chunk)), 1, bits // 4))


def verified_salt(docs: DataFrame, bits: int = 128) -> int:
    """The first salt under which all distinct chunks have distinct identifiers."""
    chunks = docs.select(F.explode(text_chunks()).alias("chunk"))
    for salt in count():
        store = chunks.select(chunk_id(F.col("chunk"), salt, bits).alias("id"), "chunk").distinct()
        if store.groupBy("id").count().where("count > 1").isEmpty():
            return salt
    raise AssertionError("unreachable")


def mark_copies(docs: DataFrame, bits: int = 128) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (``doc_id`` of the row that stays, the
    largest of the group), ``group_size``, ``kept``, ``text_sha256`` and
    ``text_key``.  A null text counts as empty.  Of rows that repeat both text
    and ``doc_id`` one stays; a null ``doc_id`` is the smallest.  An empty
    table gives an empty result.
    """
    salt = verified_salt(docs, bits)
    recipes = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        F.transform(text_chunks(), lambda c: chunk_id(c, salt, bits)).alias("recipe"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
        text_key().alias("text_key"),
    ).checkpoint()
    # Written before the join, so that both sides are plain shuffles and adaptive
    # execution can split a recipe that holds a large share of all rows.
    groups = (recipes.groupBy(F.col("recipe").alias("group_recipe"))
              .agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "row_id")).alias("stays"))
              .where("copies > 1").checkpoint())
    joined = recipes.join(groups, F.col("recipe") == F.col("group_recipe"), "left")
    alone = F.col("copies").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("stays.row_id") == F.col("row_id"))).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    return keep_rows(docs, mark_copies(docs).where("kept"))
