"""Jobs that ingest the raw dump ``posting_lines``.

The dump is read as plain text lines with the fixed positional layout; no
header handling or schema inference is involved, so every line lands either
in the typed postings or in the quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadcluster.session import new_work_dir
from threadcluster.sources import lines
from threadcluster.sources.tables import read_posting_lines


def load_postings_from_lines(spark: SparkSession, data_dir: str, on_invalid: str = "drop") -> DataFrame:
    """Typed postings from the dump, written as a table; rejects quarantined.

    One scan parses the dump into a table below the shared checkpoint
    folder, partitioned into the postings and the quarantine.
    ``on_invalid='error'`` fails when any line was rejected.
    """
    raw = read_posting_lines(spark, data_dir)
    postings, _ = lines.ingest_lines(raw, new_work_dir(spark, "parsed_lines"), on_invalid)
    return postings


def load_postings_from_text(spark: SparkSession, path: str, on_invalid: str = "drop") -> DataFrame:
    """The same for a dump that lies as plain text files at ``path``.

    A line ends at a line feed, a carriage return, or both in this order.
    """
    postings, _ = lines.ingest_lines(lines.scan_lines(spark, path), new_work_dir(spark, "parsed_lines"), on_invalid)
    return postings


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_rejects(read_posting_lines(spark, data_dir))


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_error_summary(read_posting_lines(spark, data_dir))
