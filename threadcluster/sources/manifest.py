"""Lasting job folders that notice when their input has been replaced.

A job that keeps state between runs (a stream, a stopped fit) also keeps the names,
sizes and times of the files it was started on.  If one of them has changed or gone,
the state belongs to other data, and the job starts afresh in a new folder.  Files
that are only added continue the job, where its input may grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from threadcluster.session import job_dir

FILE = ["path", "length", "modified"]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path``, ``length`` and ``modified`` of every data file below ``paths``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([*paths])
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def input_dir(spark: SparkSession, name: str, data_dir: str, *parameters: object,
              growing: Sequence[str] = (), fixed: Sequence[str] = ()) -> str:
    """The lasting folder of job ``name`` for the tables of ``data_dir`` as they are now.

    ``growing`` tables may gain files between runs; ``fixed`` ones may not change
    at all.  Both may be patterns.  The same input and ``parameters`` give the same
    folder, also in a later application.
    """
    base = job_dir(spark, name, data_dir, *parameters)
    parts = [list_files(spark, [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]).withColumn("grows", F.lit(grows))
             for tables, grows in ((growing, True), (fixed, False)) if tables]
    now = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    seen = read_if_present(spark, f"{base}/input")
    number, added = 0, now
    if seen is not None:
        number = seen.agg(F.max("start")).first()[0]
        known = seen.where(F.col("start") == number)
        added = now.join(known, FILE, "left_anti")
        if not known.join(now, FILE, "left_anti").isEmpty() or not added.where(~F.col("grows")).isEmpty():
            number, added = number + 1, now
    added.write.mode("append").parquet(f"{base}/input/start={number}")
    return f"{base}/{number}"
