"""Clustering of question-and-answer postings on Spark DataFrames.

The library turns raw postings into typed tables, joins questions to their
answers, scores each answered question by its best answer, clusters the
resulting points with integer k-means and profiles each cluster by dominant
language, share, size and median score.  It also keeps the posting snapshot
current from a change feed, in batch and as Structured Streaming jobs.

Subpackages:

* ``functions`` -- column expressions (label lookup, strict integers, hashing,
  squared distances).
* ``sources`` -- readers and writers (tables, raw lines, report text).
* ``operators`` -- DataFrame-to-DataFrame operators.
* ``plans`` -- jobs that read named tables from a data folder and run the
  operators end to end.
* ``streaming`` -- the streaming forms of ingest, change feed and assignment.
"""

from threadcluster.config import LABELS, ClusterConfig

__all__ = ["LABELS", "ClusterConfig"]
