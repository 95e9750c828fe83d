"""Jobs over the change feed: the current snapshot, the snapshot at a moment,
the feed without copies, late arrivals and the incrementally kept scores.

Jobs that write a table put it in a fresh folder below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and return it read back, so the
result outlives the job's lineage and a lost executor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from threadcluster.operators import changes
from threadcluster.plans.current_tables import CurrentTables
from threadcluster.session import new_work_dir
from threadcluster.sources.manifest import input_dir
from threadcluster.sources.tables import read_post_versions, read_postings, write_table

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def save(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new shared folder; read it back."""
    path = new_work_dir(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted snapshot, not yet written."""
    return changes.upsert_post_versions(read_postings(spark, data_dir), read_post_versions(spark, data_dir))


def upsert_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the snapshot; returns the current postings.

    They are a lasting table of this job.  A later run merges into it again, which
    applies no change twice, and takes in the files that the feed has gained.
    """
    path = input_dir(spark, "postings-current", data_dir, growing=["post_versions"], fixed=["postings"])
    tables, versions = CurrentTables(spark, path), read_post_versions(spark, data_dir)
    if tables.batch is None:
        base = read_postings(spark, data_dir)
        tables.start(base, base.count(), versions)
    else:
        tables.merge(versions, tables.batch + 1)
    return tables.postings()


def dedup_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.dedup_post_versions(read_post_versions(spark, data_dir))


def postings_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return changes.postings_as_of(read_postings(spark, data_dir), read_post_versions(spark, data_dir), as_of)


def late_post_versions(spark: SparkSession, data_dir: str, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    delay_us = int(delay / dt.timedelta(microseconds=1))
    return changes.late_post_versions(read_post_versions(spark, data_dir), delay_us)


def merge_scored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the table of best answer scores current by merging the feed into it.

    The first run scores the base postings.  From then on a run rescores only the
    questions that changes concern, and rewrites only their buckets.
    """
    path = input_dir(spark, "scores-current", data_dir, growing=["post_versions"], fixed=["postings"])
    tables, base = CurrentTables(spark, path, scores=True), read_postings(spark, data_dir)
    tables.start(base, base.count())
    tables.merge(read_post_versions(spark, data_dir), tables.batch + 1)
    return tables.scored()


def postings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state the postings have had, written as a table."""
    history = changes.postings_history(read_postings(spark, data_dir), read_post_versions(spark, data_dir))
    return save(history, spark, "postings_history")
