"""Readers and writers: named Parquet tables, raw posting lines, report text."""

from threadcluster.sources.tables import (
    read_centroid_sets, read_centroids, read_points, read_post_versions,
    read_posting_lines, read_postings, read_table, write_table,
)
from threadcluster.sources.lines import (
    load_postings_from_lines, parse_error_summary, parse_lines, parse_rejects, scan_lines,
)
from threadcluster.sources.report_text import report_lines, write_report_text

__all__ = [
    "read_table", "write_table", "read_postings", "read_posting_lines", "read_post_versions",
    "read_points", "read_centroid_sets", "read_centroids", "scan_lines", "parse_lines",
    "load_postings_from_lines", "parse_rejects", "parse_error_summary", "report_lines",
    "write_report_text",
]
