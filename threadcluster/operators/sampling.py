"""Repeatable samples without replacement, and the seeds of the fit.

Rows are ranked by a seeded md5 of their id (then the id), which does not
depend on partitioning or row order, so every run and every engine draws the
same rows.  The stratified draw is a window ``row_number() <= n``; Spark
applies the limit per task before the shuffle, so even a stratum holding most
rows sends only ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from threadcluster.config import DEFAULT, ClusterConfig
from threadcluster.functions.hashing import seeded_hash


def _enough(got, wanted: int, message: str):
    """A filter that keeps every row, or fails the job; unlike a column it is never pruned."""
    return F.when(got >= wanted, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))


def sample_stratified(points: DataFrame, n: int = 3, seed: int = 42, strata: str = "x") -> DataFrame:
    """Exactly ``n`` rows per distinct ``strata`` value: ``id, x, y, sample_rank``.

    Fails when a stratum has fewer than ``n`` rows; the check runs inside the
    plan, on the sample itself.
    """
    ranked = points.withColumn("_h", seeded_hash(F.col("id"), seed)).withColumn(
        "sample_rank", F.row_number().over(Window.partitionBy(strata).orderBy("_h", "id")))
    sample = ranked.where(F.col("sample_rank") <= n)
    counted = sample.withColumn("_got", F.max("sample_rank").over(Window.partitionBy(strata)))
    return (counted.where(_enough(F.col("_got"), n, f"a stratum has fewer than {n} rows to sample"))
            .select("id", "x", "y", F.col("sample_rank").cast("int").alias("sample_rank")))


def sample_uniform(points: DataFrame, k: int = 45, seed: int = 42) -> DataFrame:
    """Exactly ``k`` rows of the whole table: ``id, x, y, sample_rank``.

    A top-k by the seeded hash; each task keeps its own best ``k`` before the
    merge.  Fails when the table has fewer than ``k`` rows.
    """
    top = points.withColumn("_h", seeded_hash(F.col("id"), seed)).orderBy("_h", "id").limit(k)
    order = Window.orderBy("_h", "id")
    ranked = (top.withColumn("_got", F.count(F.lit(1)).over(Window.partitionBy()))
              .withColumn("sample_rank", F.row_number().over(order).cast("int")))
    return (ranked.where(_enough(F.col("_got"), k, f"fewer than {k} rows to sample"))
            .select("id", "x", "y", "sample_rank"))


def _check_k(config: ClusterConfig) -> int:
    if config.k % len(config.labels) != 0:
        raise ValueError(f"k = {config.k} is not a multiple of the {len(config.labels)} labels")
    return config.k // len(config.labels)


def seed_centroids(points: DataFrame, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Initial centroids ``cluster_id, cx, cy`` (k rows).

    Stratified by label column (``k / labels`` per x, numbered by x, then
    rank), or uniform when the spread is below 500.  Equal seeds are kept.
    """
    if config.uniform_seeding:
        return seed_centroids_uniform(points, config)
    per_label = _check_k(config)
    sample = sample_stratified(points, per_label, config.seed)
    numbered = sample.select(
        (F.row_number().over(Window.orderBy("x", "sample_rank")) - 1).cast("int").alias("cluster_id"),
        F.col("x").alias("cx"), F.col("y").alias("cy"))
    return numbered


def seed_centroids_uniform(points: DataFrame, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Initial centroids drawn from the whole table, regardless of label."""
    _check_k(config)
    sample = sample_uniform(points, config.k, config.seed)
    return sample.select((F.col("sample_rank") - 1).cast("int").alias("cluster_id"),
                         F.col("x").alias("cx"), F.col("y").alias("cy"))


def collect_seeds(points: DataFrame, config: ClusterConfig = DEFAULT) -> list[tuple[int, int, int]]:
    """Seeds as ``(cluster_id, cx, cy)`` on the driver; fails unless exactly k.

    At most ``k + 1`` rows are fetched.
    """
    rows = seed_centroids(points, config).orderBy("cluster_id").limit(config.k + 1).collect()
    if len(rows) != config.k:
        raise ValueError(f"seeding gave {len(rows)} centroids, expected {config.k}")
    return [(int(r["cluster_id"]), int(r["cx"]), int(r["cy"])) for r in rows]


def collect_seeds_for(points: DataFrame, ks: Sequence[int],
                      config: ClusterConfig = DEFAULT) -> dict[int, list[tuple[int, int, int]]]:
    """:func:`collect_seeds` for several numbers of clusters, from one sample.

    A label's seeds for a smaller k are the first of those for a larger one.  A
    k that can't be seeded is missing from the result.
    """
    labels = len(config.labels)
    counts = [r["count"] for r in points.groupBy("x").count().limit(labels + 1).collect()]
    fitting = [k for k in ks if len(counts) == labels and k > 0 and k % labels == 0 and k // labels <= min(counts)]
    if not fitting:
        return {}
    sample = sorted((r["x"], r["sample_rank"], r["y"])
                    for r in sample_stratified(points, max(fitting) // labels, config.seed).collect())
    return {k: [(n, int(x), int(y)) for n, (x, _, y) in enumerate(s for s in sample if s[1] <= k // labels)]
            for k in fitting}


def collect_reservoir_seeds(points: DataFrame, config: ClusterConfig = DEFAULT,
                            seed: int = 42) -> list[tuple[int, int, int]]:
    """Seeds drawn at random per label column, numbered by x, then draw order.

    Every row gets a random key; the ``k / labels`` least keys of each x are
    kept.  Like a reservoir draw this is a uniform sample without replacement,
    but the per-x limit is applied in every task before the shuffle, so no
    label's rows are gathered in one place.
    """
    per_label = _check_k(config)
    keyed = points.select("id", "x", "y", F.rand(seed).alias("_r"))
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("x").orderBy("_r", "id")))
    rows = (ranked.where(F.col("_rank") <= per_label).orderBy("x", "_rank")
            .limit(config.k + 1).collect())
    if len(rows) != config.k:
        raise ValueError(f"seeding gave {len(rows)} centroids, expected {config.k}")
    return [(i, int(r["x"]), int(r["y"])) for i, r in enumerate(rows)]
