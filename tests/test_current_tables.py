"""Tables kept current by merging, and lasting jobs whose input changes between runs."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import spark_rows
from threadcluster import schemas, streaming
from threadcluster.operators import changes, threads
from threadcluster.plans import changes as change_jobs, points
from threadcluster.plans.current_tables import CurrentTables
from threadcluster.sources.buckets import BucketTables, buckets_of, hash_bucket
from threadcluster.sources.tables import read_post_versions, read_postings


@pytest.fixture()
def own_dir(small_dir, tmp_path):
    """A copy of the data folder whose tables a test may replace."""
    for table in Path(small_dir).glob("p*.parquet"):
        (tmp_path / table.name).write_bytes(table.read_bytes())
    for table in ("question_points", "centroid_sets"):
        (tmp_path / f"{table}.parquet").write_bytes((Path(small_dir) / f"{table}.parquet").read_bytes())
    return tmp_path


def _keep(path: Path, part: slice) -> None:
    """Replace a table by some of its rows."""
    table = pq.read_table(path)
    pq.write_table(table.take([*range(table.num_rows)][part]), path)


def test_a_batch_writes_only_the_buckets_it_touches(spark, small_dir, tmp_path):
    base, versions = read_postings(spark, small_dir), read_post_versions(spark, small_dir)
    tables = CurrentTables(spark, str(tmp_path), scores=True)
    tables.start(base, rows=16 * 2_000_000)
    one = versions.where(F.col("id") == versions.where("posting_type = 2").first()["id"])
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("postings/place=*/bucket=*/*.parquet")}
    tables.merge(one, 0)
    new = {p for p in tmp_path.glob("postings/place=*/bucket=*/*.parquet") if before.get(p) != p.stat().st_mtime_ns}
    assert {p.parent.name for p in new} == {f"bucket={buckets_of(one, hash_bucket('id', 16))[0]}"}
    assert spark_rows(tables.scored()) == spark_rows(threads.scored_postings(changes.upsert_post_versions(base, one)))


def test_batches_in_any_order_and_repeated_end_at_the_same_tables(spark, small_dir, tmp_path):
    base, versions = read_postings(spark, small_dir), read_post_versions(spark, small_dir)
    parts = [versions.where(F.pmod(F.xxhash64("change_id"), F.lit(3)) == n) for n in range(3)]
    tables = CurrentTables(spark, str(tmp_path), scores=True)
    tables.start(base, rows=0)
    for batch, part in enumerate([parts[2], parts[0], parts[2], parts[1], parts[0]]):
        tables.merge(part, batch)
        tables.merge(part, batch)
    want = changes.upsert_post_versions(base, versions)
    again = CurrentTables(spark, str(tmp_path), scores=True)
    assert again.batch == 4
    assert spark_rows(again.postings()) == spark_rows(want)
    assert spark_rows(again.scored().select("id", "high_score")) == spark_rows(
        threads.scored_postings(want).select("id", "high_score"))


def test_a_batch_that_stops_before_its_end_leaves_the_old_rows(spark, tmp_path):
    schema = schemas.T.StructType([schemas.T.StructField("n", schemas.T.LongType())])
    bucket = hash_bucket("n", 4)
    tables = BucketTables(spark, str(tmp_path), numbers=schema)
    tables.replace("numbers", spark.range(10).withColumnRenamed("id", "n"), bucket, range(4))
    tables.commit(0)
    tables.replace("numbers", spark.createDataFrame([], schema), bucket, range(4))
    assert tables.read("numbers").count() == 0
    tables = BucketTables(spark, str(tmp_path), numbers=schema)
    assert tables.batch == 0 and tables.read("numbers").count() == 10
    tables.replace("numbers", spark.createDataFrame([], schema), bucket, range(4))
    tables.commit(1)
    assert BucketTables(spark, str(tmp_path), numbers=schema).read("numbers").count() == 0


@pytest.mark.parametrize("job, batch_job, table", [
    (points.kmeans_resume, None, "question_points"),
    (streaming.stream_cluster_sizes, lambda s, d: points.cluster_sizes(s, d, set_id=1), "question_points"),
    (streaming.stream_dedup_post_versions, change_jobs.dedup_post_versions, "post_versions"),
    (streaming.stream_upsert_post_versions, None, "postings"),
    (change_jobs.merge_scored_postings, None, "post_versions"),
])
def test_replaced_input_starts_afresh(spark, own_dir, tmp_path_factory, job, batch_job, table):
    first = spark_rows(job(spark, str(own_dir)))
    assert spark_rows(job(spark, str(own_dir))) == first
    _keep(own_dir / f"{table}.parquet", slice(None, None, 2))
    copy = tmp_path_factory.mktemp("copy")
    for path in own_dir.glob("*.parquet"):
        (copy / path.name).write_bytes(path.read_bytes())
    got = spark_rows(job(spark, str(own_dir)))
    assert got != first and got == spark_rows((batch_job or job)(spark, str(copy)))


def test_late_changes_of_a_shuffled_feed(spark, own_dir):
    path = own_dir / "post_versions.parquet"
    feed = pq.read_table(path)
    order = [*range(feed.num_rows)]
    random.Random(3).shuffle(order)
    parts = [feed.take(order[n::4]) for n in range(4)]
    want = spark_rows(change_jobs.late_post_versions(spark, str(own_dir)))
    assert want
    pq.write_table(parts[0], path)
    pq.write_table(parts[1], own_dir / "post_versions-1.parquet")
    streaming.stream_late_post_versions(spark, str(own_dir), max_files=1)
    now = changes.late_post_versions(spark.read.parquet(f"{own_dir}/post_versions*.parquet"))
    assert spark_rows(streaming.stream_late_post_versions(spark, str(own_dir))) == spark_rows(now)
    for n in (2, 3):
        pq.write_table(parts[n], own_dir / f"post_versions-{n}.parquet")
    assert spark_rows(streaming.stream_late_post_versions(spark, str(own_dir), max_files=1)) == want
