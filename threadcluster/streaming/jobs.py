"""Structured Streaming forms of ingest, change feed, scoring and assignment.

Every job runs a stream to the end of its input (``availableNow``) and keeps
its checkpoint and output below one work folder in the cluster's shared
checkpoint folder.  By default a job has one folder for each input, so it resumes
after a restart; another ``work_dir`` starts it afresh.  The
checkpoint records which input files and micro-batches are done, and every
write is either Spark's exactly-once file sink or an overwrite of a folder
named by the micro-batch id, so a batch that is run again after a failure
replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadcluster import schemas
from threadcluster.operators import changes, kmeans as km
from threadcluster.operators.profile import cluster_sizes
from threadcluster.plans.current_tables import CurrentTables
from threadcluster.sources import lines as line_parser
from threadcluster.sources.manifest import input_dir
from threadcluster.sources.tables import read_centroids, read_postings
from threadcluster.streaming.sources import table_stream

POSTING_COLUMNS = schemas.POSTING_COLUMNS


def run_to_end(writer) -> None:
    """Start ``writer`` with an ``availableNow`` trigger and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _batches(path: str) -> str:
    return path.rstrip("/")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the batch's own folder, so a retried batch replaces itself."""
    df.write.mode("overwrite").parquet(f"{_batches(path)}/batch_id={batch_id}")


def _init_batches(spark: SparkSession, path: str, schema) -> None:
    """Write the empty batch -1, so the table exists before the first batch."""
    _write_batch(spark.createDataFrame([], schema), path, -1)


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batch folders of ``path`` as one table."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


# Ingest ------------------------------------------------------------------

REJECTS = schemas.T.StructType([
    schemas.T.StructField("line", schemas.T.StringType(), True),
    schemas.T.StructField("reason", schemas.T.StringType(), True),
])


def ingest_lines(spark: SparkSession, line_stream: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse a stream of raw lines into ``<work_dir>/postings`` and the
    quarantine ``<work_dir>/rejects``; returns both tables read back.

    The stream keys on no field, so repeated lines stay repeated rows.
    """
    postings_path, rejects_path = f"{work_dir}/postings", f"{work_dir}/rejects"
    _init_batches(spark, postings_path, schemas.POSTINGS)
    _init_batches(spark, rejects_path, REJECTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = km.cached(line_parser.parse_lines(batch))
        try:
            _write_batch(parsed.where(F.col("reason").isNull()).select(*POSTING_COLUMNS), postings_path, batch_id)
            _write_batch(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), rejects_path, batch_id)
        finally:
            parsed.unpersist()

    run_to_end(line_stream.writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{work_dir}/_checkpoint"))
    return (_read_batches(spark, postings_path, schemas.POSTINGS),
            _read_batches(spark, rejects_path, REJECTS))


def line_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Text files arriving in ``folder``, one row per line (column ``value``)."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder)


def stream_ingest_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ``posting_lines`` table read as a stream and ingested."""
    work_dir = work_dir or input_dir(spark, "stream_ingest_lines", data_dir, growing=["posting_lines*"])
    stream = table_stream(spark, data_dir, "posting_lines", schemas.LINES)
    postings, _ = ingest_lines(spark, stream, work_dir)
    return postings


# Assignment to fixed centroids -------------------------------------------

def assign_point_stream(points: DataFrame, centroids: Sequence[km.Centroid], work_dir: str) -> DataFrame:
    """Append the assignment of every arriving point to ``<work_dir>/assigned``.

    The file sink commits each micro-batch once, so a restart neither loses
    nor repeats a point.
    """
    out = f"{work_dir}/assigned"
    run_to_end(km.assign_clusters(points, centroids).writeStream.format("parquet")
               .option("path", out).option("checkpointLocation", f"{work_dir}/_checkpoint"))
    return points.sparkSession.read.parquet(out)


def stream_assign_points(spark: SparkSession, data_dir: str, set_id: int = 1,
                         work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or input_dir(spark, "stream_assign_points", data_dir, set_id, growing=["question_points*"], fixed=["centroid_sets"])
    points = table_stream(spark, data_dir, "question_points", schemas.POINTS)
    return assign_point_stream(points, km.collect_centroids(read_centroids(spark, data_dir, set_id)), work_dir)


def cluster_size_stream(points: DataFrame, centroids: Sequence[km.Centroid], work_dir: str) -> DataFrame:
    """Running points per cluster, kept in the stream's state store.

    The state holds one count per centroid; each micro-batch rewrites the
    small result table ``<work_dir>/sizes`` in full.
    """
    out = f"{work_dir}/sizes"
    cluster, _ = km.nearest(centroids)
    assigned = points.select(cluster.cast("int").alias("cluster_id"), F.lit(1).cast("bigint").alias("w"))
    sizes = cluster_sizes(assigned)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_to_end(sizes.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", f"{work_dir}/_checkpoint"))
    return points.sparkSession.read.parquet(out)


def stream_cluster_sizes(spark: SparkSession, data_dir: str, set_id: int = 1,
                         work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or input_dir(spark, "stream_cluster_sizes", data_dir, set_id, growing=["question_points*"], fixed=["centroid_sets"])
    points = table_stream(spark, data_dir, "question_points", schemas.POINTS)
    return cluster_size_stream(points, km.collect_centroids(read_centroids(spark, data_dir, set_id)), work_dir)


# Change feed ---------------------------------------------------------------

def merge_stream(versions: DataFrame, tables: CurrentTables, work_dir: str) -> None:
    """Merge every batch of a change stream into ``tables``.

    A batch rewrites only the buckets it touches.  One that is run again after a
    failure is left out if it counts already, and else starts from the old content.
    """
    run_to_end(versions.writeStream.foreachBatch(tables.merge).option("checkpointLocation", f"{work_dir}/_checkpoint"))


def stream_upsert_post_versions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The postings, kept current while the change feed is read as a stream."""
    work_dir = work_dir or input_dir(spark, "stream_upsert_post_versions", data_dir,
                                     growing=["post_versions*"], fixed=["postings"])
    tables, base = CurrentTables(spark, f"{work_dir}/tables"), read_postings(spark, data_dir)
    tables.start(base, base.count())
    merge_stream(table_stream(spark, data_dir, "post_versions", schemas.POST_VERSIONS), tables, work_dir)
    return tables.postings()


def dedup_stream(versions: DataFrame, work_dir: str) -> DataFrame:
    """The feed without redelivered copies, appended to ``<work_dir>/changes``.

    The stream remembers every change id, so a copy is found however late it
    comes, and no change is dropped for being late.
    """
    out = f"{work_dir}/changes"
    run_to_end(versions.dropDuplicates(["change_id"]).writeStream.format("parquet").option("path", out)
               .option("checkpointLocation", f"{work_dir}/_checkpoint"))
    return versions.sparkSession.read.parquet(out)


def stream_dedup_post_versions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or input_dir(spark, "stream_dedup_post_versions", data_dir, growing=["post_versions*"])
    return dedup_stream(table_stream(spark, data_dir, "post_versions", schemas.POST_VERSIONS), work_dir)


def stream_scored_postings(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The best answer scores over the postings that the change feed makes, without a snapshot to start from."""
    work_dir = work_dir or input_dir(spark, "stream_scored_postings", data_dir, growing=["post_versions*"])
    tables = CurrentTables(spark, f"{work_dir}/tables", scores=True)
    versions = table_stream(spark, data_dir, "post_versions", schemas.POST_VERSIONS)
    tables.start(spark.createDataFrame([], schemas.POSTINGS), spark.read.parquet(f"{data_dir}/post_versions*.parquet").count())
    merge_stream(versions, tables, work_dir)
    return tables.scored()
