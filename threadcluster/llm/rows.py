"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """``text``, with null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> Column:
    """A hash that tells apart rows which share a ``doc_id``."""
    return F.xxhash64(text_or_empty())


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, text key)`` is in ``kept``, each once.

    ``kept`` has the columns ``doc_id`` (may be null) and ``text_key``.  Rows
    that repeat both values are one row of the result.  All columns of ``docs``
    come back unchanged, whatever their names.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    found = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")),
                      "left_semi")
    same = Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    return found.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")


def is_small(table: DataFrame, rows: int = 50_000) -> bool:
    """Whether a table of short rows is small enough to send to every executor.

    Counts at most ``rows + 1`` rows, so it stays cheap; call it on a table that
    is already written.
    """
    return table.limit(rows + 1).count() <= rows
