"""Structured Streaming jobs: line ingest, change-feed upsert and scoring,
deduplication, late changes, and assignment of arriving points to fixed centroids."""

from threadcluster.streaming.jobs import (
    assign_point_stream, cluster_size_stream, dedup_stream, ingest_lines, line_file_stream,
    merge_stream, stream_assign_points, stream_cluster_sizes, stream_dedup_post_versions,
    stream_ingest_lines,
    stream_scored_postings, stream_upsert_post_versions,
)
from threadcluster.streaming.late import LateChanges, stream_late_post_versions
from threadcluster.streaming.sources import table_stream

__all__ = [
    "table_stream", "line_file_stream", "ingest_lines", "assign_point_stream", "cluster_size_stream",
    "merge_stream", "dedup_stream", "stream_ingest_lines", "stream_assign_points",
    "stream_cluster_sizes", "stream_dedup_post_versions", "stream_upsert_post_versions", "stream_scored_postings",
    "LateChanges", "stream_late_post_versions",
]
