"""Named Parquet tables of a data folder, read with their declared types.

Every reader selects and casts the declared columns, so Catalyst prunes the
scan to those columns and pushes later filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from threadcluster import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_postings(spark: SparkSession, data_dir: str, name: str = "postings") -> DataFrame:
    return _typed(read_table(spark, data_dir, name), schemas.POSTINGS)


def read_posting_lines(spark: SparkSession, data_dir: str, name: str = "posting_lines") -> DataFrame:
    return read_table(spark, data_dir, name).select(F.col("value").cast("string"))


def read_post_versions(spark: SparkSession, data_dir: str, name: str = "post_versions") -> DataFrame:
    return _typed(read_table(spark, data_dir, name), schemas.POST_VERSIONS)


def read_points(spark: SparkSession, data_dir: str, name: str = "question_points") -> DataFrame:
    return _typed(read_table(spark, data_dir, name), schemas.POINTS)


def read_centroid_sets(spark: SparkSession, data_dir: str, name: str = "centroid_sets") -> DataFrame:
    return _typed(read_table(spark, data_dir, name), schemas.CENTROID_SETS)


def read_centroids(spark: SparkSession, data_dir: str, set_id: int) -> DataFrame:
    """Centroids ``(cluster_id, cx, cy)`` of one saved set."""
    sets = read_centroid_sets(spark, data_dir)
    return sets.where(F.col("set_id") == set_id).select("cluster_id", "cx", "cy")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)
