"""Profiles of the clusters: size, label mix, dominant label, share, median.

All profiles run on assigned points carrying a weight ``w`` (1 per row, or
the multiplicity of a distinct point), so they are plain aggregations with
map-side partial aggregation.  The exact median ranks the distinct scores
of each cluster by a running sum of their weights; a cluster holds at most
one row per distinct score, whatever its number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from threadcluster.config import DEFAULT, ClusterConfig
from threadcluster.functions.integers import tdiv
from threadcluster.functions.labels import label_name
from threadcluster.operators.kmeans import Centroid, nearest
from threadcluster.operators.scan import prefix_scan


def assign_weighted(points: DataFrame, centroids: Sequence[Centroid], weight: str | None = None) -> DataFrame:
    """``cluster_id, x, y, w`` for points (weight 1 per row unless given)."""
    cluster, _ = nearest(centroids)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return points.select(cluster.cast("int").alias("cluster_id"), "x", "y", w.alias("w"))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Points per non-empty cluster: ``cluster_id, size``."""
    return assigned.groupBy("cluster_id").agg(F.sum("w").alias("size"))


def cluster_label_counts(assigned: DataFrame, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Points per (cluster, label); ``label_idx = x div spread``.

    A label index outside the label list fails the job.
    """
    idx = tdiv(F.col("x"), F.lit(config.spread))
    counts = assigned.groupBy("cluster_id", idx.alias("label_idx")).agg(F.sum("w").alias("n"))
    return counts.select("cluster_id", label_name(F.col("label_idx"), config.labels).alias("label"),
                         F.col("label_idx").cast("int").alias("label_idx"), "n")


def dominant_label(label_counts: DataFrame) -> DataFrame:
    """Most frequent label per cluster, ties to the lower label index: ``cluster_id, label, n``."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("label_idx").alias("label_idx"),
                          F.col("label").alias("label")))
    return label_counts.groupBy("cluster_id").agg(best.alias("_b")).select(
        "cluster_id", F.col("_b.label").alias("label"), (-F.col("_b.neg")).alias("n"))


def dominant_share(label_counts: DataFrame, integer_share: bool = False) -> DataFrame:
    """``cluster_id, label, label_pct``: the dominant label's share in percent.

    ``integer_share`` divides the integers before scaling, which yields
    100.0 for a pure cluster and 0.0 for a mixed one (the integer form of the
    report).
    """
    dom = dominant_label(label_counts)
    sizes = label_counts.groupBy("cluster_id").agg(F.sum("n").alias("size"))
    joined = dom.join(sizes, "cluster_id")
    if integer_share:
        pct = tdiv(F.col("n"), F.col("size")).cast("double") * 100.0
    else:
        pct = F.col("n") * 100.0 / F.col("size")
    return joined.select("cluster_id", "label", pct.cast("double").alias("label_pct"))


def weighted_median(df: DataFrame, group_cols: Sequence[str], value: str, weight: str,
                    out: str = "median", bounded_groups: bool = False,
                    bounded_values: bool = False) -> DataFrame:
    """Exact median of ``value`` per group, each row counted ``weight`` times.

    An odd count takes the middle value; an even count takes ``(a + b) div 2``
    of the middle two, truncating toward zero.  The rows are first reduced to
    distinct ``(group, value)`` pairs with summed weights, then ranked by a
    running sum of the weights:

    * ``bounded_values``: the values come from a bounded domain (such as the
      score range), so a group holds at most that many distinct rows however
      many rows fed it; the running sum is a window within each group, one
      shuffle and one sort.
    * otherwise a distributed prefix scan over quantile-cut slices of the
      value (:func:`threadcluster.operators.scan.prefix_scan`), so no group
      needs to fit in one task.
    """
    group_cols = list(group_cols)
    distinct = df.groupBy(*group_cols, value).agg(F.sum(weight).cast("bigint").alias("_dw"))
    if bounded_values:
        in_group = Window.partitionBy(*group_cols)
        running = in_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        joined = distinct.select("*", F.sum("_dw").over(running).alias("_cum"),
                                 F.sum("_dw").over(in_group).alias("_n"))
    else:
        ranked = prefix_scan(distinct, [value], "_dw", "_cum", op="sum", group_cols=group_cols,
                             inclusive=True, bounded_groups=bounded_groups)
        totals = distinct.groupBy(*group_cols).agg(F.sum("_dw").alias("_n"))
        if bounded_groups:
            totals = F.broadcast(totals)
        joined = ranked.join(totals, group_cols)
    lo_rank = tdiv(F.col("_n") + 1, F.lit(2))
    hi_rank = tdiv(F.col("_n"), F.lit(2)) + 1
    first = F.col("_cum") - F.col("_dw") + 1

    def holds(rank):
        return (rank >= first) & (rank <= F.col("_cum"))

    picked = joined.where(holds(lo_rank) | holds(hi_rank)).groupBy(*group_cols).agg(
        F.max(F.when(holds(lo_rank), F.col(value))).alias("_a"),
        F.max(F.when(holds(hi_rank), F.col(value))).alias("_b"))
    return picked.select(*group_cols, tdiv(F.col("_a") + F.col("_b"), F.lit(2)).alias(out))


def cluster_medians(assigned: DataFrame) -> DataFrame:
    """Exact median score per non-empty cluster: ``cluster_id, median_score``."""
    return weighted_median(assigned, ["cluster_id"], "y", "w", "median_score",
                           bounded_groups=True, bounded_values=True)


def cluster_report(assigned: DataFrame, config: ClusterConfig = DEFAULT, integer_share: bool = False) -> DataFrame:
    """Profile of each non-empty cluster, in report order.

    ``cluster_id, label, label_pct, size, median_score`` ordered by median,
    then cluster id.  Every part has at most one row per centroid, so the
    parts join as small tables.
    """
    counts = cluster_label_counts(assigned, config)
    share = dominant_share(counts, integer_share)
    sizes = cluster_sizes(assigned)
    medians = cluster_medians(assigned)
    report = share.join(sizes, "cluster_id").join(medians, "cluster_id")
    return report.select(
        F.col("cluster_id").cast("int"), "label", "label_pct", F.col("size").cast("bigint"),
        F.col("median_score").cast("bigint"),
    ).orderBy("median_score", "cluster_id")


def approx_median(df: DataFrame, group_cols: Sequence[str], value: str, accuracy: int = 10_000,
                  out: str = "approx_median", count_out: str = "n") -> DataFrame:
    """An actual value within rank error ``n / accuracy`` of the middle, per group.

    A mergeable quantile sketch per group: memory stays bounded however large
    the group, and partial sketches merge after the shuffle.
    """
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(count_out),
        F.percentile_approx(F.col(value), 0.5, accuracy).cast("bigint").alias(out))
