"""Streaming sources over the Parquet tables of a data folder.

A table ``<name>`` is every file or folder ``<name>*.parquet`` in the folder, so
new files of the same table (``postings-0002.parquet`` ...) are picked up as they
land, and so are the part files of a table that Spark wrote.  The schema is declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder`` with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
