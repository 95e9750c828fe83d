"""Fixed-width text rendering of a cluster report.

Three header lines, then one line per cluster in report order:
``'%7d  %-17s (%-5.1f%%)      %7d'`` of median score, label, share and size.
Java formatting rounds the share half up and widens, never cuts, long fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# The report's three header lines.
HEADER = (
    "Resulting clusters:",
    "  Score  Dominant language (%percent)  Questions",
    "=" * 48,
)
ROW_FORMAT = "%7d  %-17s (%-5.1f%%)      %7d"


def report_lines(report: DataFrame) -> DataFrame:
    """``(line_no, line)`` for a report with ``label, label_pct, size, median_score``.

    Rows are numbered in report order (median_score, then cluster_id); the
    report has at most one row per centroid, so numbering it in one window is
    bounded by the number of clusters.
    """
    spark = report.sparkSession
    header = spark.createDataFrame(
        [(i + 1, text) for i, text in enumerate(HEADER)], "line_no int, line string")
    order = Window.orderBy("median_score", "cluster_id")
    body = report.select(
        (F.row_number().over(order) + len(HEADER)).cast("int").alias("line_no"),
        F.format_string(ROW_FORMAT, F.col("median_score"), F.col("label"),
                        F.col("label_pct"), F.col("size")).alias("line"),
    )
    return header.unionByName(body)


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write the lines in line_no order as one text file under ``path``."""
    lines.orderBy("line_no").coalesce(1).select("line").write.mode("overwrite").text(path)
