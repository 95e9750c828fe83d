"""Jobs over the ready-made point table and the saved centroid sets.

Every job reads ``question_points`` (``id, x, y``) and, where it needs
centroids, one set of ``centroid_sets``.  The profiles and steps run on the
distinct points with their multiplicities: many questions share one
``(x, y)``, so the weighted table is far smaller than the point table and
gives exactly the same sizes, means and medians.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadcluster.config import DEFAULT, ClusterConfig
from threadcluster.functions.integers import tdiv
from threadcluster.operators import kmeans as km
from threadcluster.operators import profile
from threadcluster.operators import sampling
from threadcluster.operators.features import label_point_counts as _label_point_counts
from threadcluster.operators.features import point_multiplicity as _point_multiplicity
from threadcluster.operators.features import require_enough_points
from threadcluster.plans.changes import save
from threadcluster.plans.clustering import cluster_points
from threadcluster.session import new_work_dir
from threadcluster.sources.manifest import input_dir, read_if_present
from threadcluster.sources.report_text import report_lines as _report_lines, write_report_text
from threadcluster.sources.tables import read_centroid_sets, read_centroids, read_points, write_table


def set_centroids(spark: SparkSession, data_dir: str, set_id: int) -> list[km.Centroid]:
    """The centroids of one saved set, on the driver (at most k rows)."""
    return km.collect_centroids(read_centroids(spark, data_dir, set_id))


def _assigned(spark: SparkSession, data_dir: str, set_id: int) -> DataFrame:
    """Distinct points ``cluster_id, x, y, w`` assigned to the set's centroids.

    The checkpoint keeps the distances to one computation per distinct point.
    Joins on ``cluster_id`` would otherwise test it for null on every row of the
    point table, which computes all distances there.
    """
    weighted = km.weighted_points(read_points(spark, data_dir))
    return profile.assign_weighted(weighted, set_centroids(spark, data_dir, set_id), "w").checkpoint()


def assign_clusters(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    """Nearest centroid of every point: ``id, x, y, cluster_id, dist``."""
    points = read_points(spark, data_dir)
    return km.assign_clusters(points, set_centroids(spark, data_dir, set_id))


def cluster_means(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    """Truncated integer mean per non-empty cluster: ``cluster_id, n, mx, my``."""
    weighted = km.weighted_points(read_points(spark, data_dir))
    return km.cluster_means(weighted, set_centroids(spark, data_dir, set_id))


def cluster_sizes(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    return profile.cluster_sizes(_assigned(spark, data_dir, set_id))


def cluster_label_counts(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    counts = profile.cluster_label_counts(_assigned(spark, data_dir, set_id))
    return counts.select("cluster_id", "label", "n")


def dominant_label(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    return profile.dominant_label(profile.cluster_label_counts(_assigned(spark, data_dir, set_id)))


def dominant_share(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    return profile.dominant_share(profile.cluster_label_counts(_assigned(spark, data_dir, set_id)))


def dominant_share_integer(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    counts = profile.cluster_label_counts(_assigned(spark, data_dir, set_id))
    return profile.dominant_share(counts, integer_share=True)


def cluster_medians(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    return profile.cluster_medians(_assigned(spark, data_dir, set_id))


def cluster_report(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    return profile.cluster_report(_assigned(spark, data_dir, set_id))


def cluster_report_integer_share(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    return profile.cluster_report(_assigned(spark, data_dir, set_id), integer_share=True)


def approx_cluster_medians(spark: SparkSession, data_dir: str, set_id: int = 1) -> DataFrame:
    """Approximate median per cluster from a mergeable quantile sketch.

    ``n`` is exact; ``approx_median`` is an actual score within rank error
    ``n / 10000`` of the middle, computed with bounded memory per cluster.
    """
    assigned = km.assign_clusters(read_points(spark, data_dir), set_centroids(spark, data_dir, set_id))
    return profile.approx_median(assigned, ["cluster_id"], "y").select(
        F.col("cluster_id").cast("int"), F.col("n").cast("bigint"), "approx_median")


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label column: exact rows and a HyperLogLog++ count of distinct scores.

    The sketch's relative standard error is 1 %, so the 5 % bound holds with a
    wide margin; sketches merge after the shuffle, so a column of any size
    costs one small state per task.
    """
    points = read_points(spark, data_dir)
    return points.groupBy("x").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct("y", rsd=0.01).cast("bigint").alias("approx_distinct_y"))


def label_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_point_counts(read_points(spark, data_dir))


def point_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _point_multiplicity(read_points(spark, data_dir))


def sample_stratified(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    return sampling.sample_stratified(read_points(spark, data_dir), n, seed)


def sample_uniform(spark: SparkSession, data_dir: str, k: int = 45, seed: int = 42) -> DataFrame:
    return sampling.sample_uniform(read_points(spark, data_dir), k, seed)


def seed_centroids(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    """The k seeds, validated: fails unless every label gives its share."""
    points = read_points(spark, data_dir)
    seeds = sampling.collect_seeds(points, config)
    return km.centroids_frame(spark, seeds)


def seed_centroids_uniform(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    points = read_points(spark, data_dir)
    seeds = sampling.collect_seeds(points, replace(config, spread=min(config.spread, 1)))
    return km.centroids_frame(spark, seeds)


def kmeans_step(spark: SparkSession, data_dir: str, set_id: int = 3) -> DataFrame:
    """One Lloyd step from a saved set: every centroid, empty ones unchanged.

    The checkpoint keeps the distances on the distinct points, as in :func:`_assigned`.
    """
    weighted = km.weighted_points(read_points(spark, data_dir)).checkpoint()
    return km.kmeans_step(weighted, set_centroids(spark, data_dir, set_id))


def fit_points(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT,
               seeds: list[km.Centroid] | None = None, start_iter: int = 1,
               on_step=None) -> km.KMeansFit:
    """Seed (unless ``seeds`` are given) and fit the point table."""
    points = km.cached(read_points(spark, data_dir))
    try:
        if seeds is None:
            require_enough_points(points, config)
            seeds = sampling.collect_seeds(points, config)
        weighted = km.cached_weights(points)
    finally:
        points.unpersist()
    try:
        return km.fit(weighted, seeds, config.eta, config.max_iter, start_iter, on_step)
    finally:
        weighted.unpersist()


def kmeans(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Final centroids of the fit from the seeded centroids."""
    return fit_points(spark, data_dir, config).centroids_frame(spark)


def kmeans_trace(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    return fit_points(spark, data_dir, config).trace_frame(spark)


def kmeans_convergence_summary(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    return fit_points(spark, data_dir, config).summary_frame(spark)


def cluster_count_comparison(spark: SparkSession, data_dir: str, ks: Sequence[int] = (15, 30, 45, 60, 75, 90),
                             config: ClusterConfig = DEFAULT) -> DataFrame:
    """How tightly fits with different numbers of clusters hold the points, to choose k.

    One row per k: ``steps``, ``converged``, ``n_clusters`` with at least one
    point, and ``total_dist``, the squared distances of all points to their
    centroids summed.  A k that can't be seeded has nulls.
    """
    points = km.cached(read_points(spark, data_dir))
    try:
        seeds = sampling.collect_seeds_for(points, ks, config)
        weighted = km.cached_weights(points)
    finally:
        points.unpersist()
    try:
        fits = km.fit_together(weighted, seeds, config.eta, config.max_iter)
        last = km.sums_together(weighted, {k: f.centroids for k, f in fits.items()}) if fits else {}
    finally:
        weighted.unpersist()
    rows = [(k, len(fits[k].steps), fits[k].converged, len(last[k]), sum(s[3] for s in last[k].values()))
            if k in fits else (k, None, None, None, None) for k in ks]
    return spark.createDataFrame(rows, "k int, steps int, converged boolean, n_clusters int, total_dist bigint")


def save_fit_state(spark: SparkSession, state_dir: str, iteration: int,
                   centroids: list[km.Centroid], total_shift: int) -> None:
    """Write the centroids and shift of step ``iteration`` to ``state_dir/step=<i>``.

    Each step gets its own folder, written by Spark's committer, so a folder
    that is present is complete and the newest one is the state to resume.
    """
    frame = km.centroids_frame(spark, centroids).select(
        "*", F.lit(iteration).alias("saved_iter"), F.lit(total_shift).cast("bigint").alias("total_shift"))
    write_table(frame.coalesce(1), f"{state_dir}/step={iteration}")


def latest_fit_state(spark: SparkSession, state_dir: str) -> tuple[list[km.Centroid], int, int] | None:
    """The newest saved centroids, their iteration and shift, or None."""
    saved = read_if_present(spark, state_dir)
    if saved is None:
        return None
    last = saved.agg(F.max("step")).first()[0]
    if last is None:
        return None
    newest = saved.where(F.col("step") == last)
    shift = newest.agg(F.max("total_shift")).first()[0]
    return km.collect_centroids(newest), int(last), int(shift)


def kmeans_resume(spark: SparkSession, data_dir: str, set_id: int = 1, config: ClusterConfig = DEFAULT,
                  state_dir: str | None = None) -> DataFrame:
    """Continue a stopped fit to convergence or the cap; final centroids.

    The fit starts from the saved set and its ``saved_iter``, unless
    ``state_dir`` already holds steps of an earlier run of this job, whose
    newest step is then continued (that step counts as done; a fit that had
    already converged or reached the cap is returned as saved).  After every
    step the centroids and the iteration are saved below ``state_dir`` (when
    not given, the job's own folder for this input, set and configuration; if the
    tables have changed since, the fit starts afresh).
    """
    state_dir = state_dir or input_dir(spark, "kmeans-state", data_dir, set_id, config,
                                       fixed=["question_points", "centroid_sets"])
    state = latest_fit_state(spark, state_dir)
    if state is None:
        sets = read_centroid_sets(spark, data_dir)
        saved = sets.where(F.col("set_id") == set_id)
        start = saved.agg(F.max("saved_iter")).first()[0]
        seeds = km.collect_centroids(saved)
        if start is None:
            raise ValueError(f"centroid set {set_id} is empty")
        start_iter = int(start)
    else:
        seeds, done, shift = state
        if shift < config.eta or done >= config.max_iter:
            return km.centroids_frame(spark, seeds)
        start_iter = done + 1
    fit = fit_points(spark, data_dir, config, seeds=seeds, start_iter=start_iter,
                     on_step=lambda i, cents, shift: save_fit_state(spark, state_dir, i, cents, shift))
    return fit.centroids_frame(spark)


def empty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids of each saved set that no point is nearest to.

    The sets are few and small; each is one aggregation over the cached
    distinct points, and the per-set results are unioned.
    """
    weighted = km.cached_weights(read_points(spark, data_dir))
    sets = read_centroid_sets(spark, data_dir)
    set_ids = sorted(int(r["set_id"]) for r in sets.select("set_id").distinct().collect())
    parts = []
    for set_id in set_ids:
        cents = set_centroids(spark, data_dir, set_id)
        cluster, _ = km.nearest(cents)
        used = weighted.select(cluster.cast("int").alias("cluster_id")).distinct()
        frame = km.centroids_frame(spark, cents)
        empty = frame.join(F.broadcast(used), "cluster_id", "left_anti")
        parts.append(empty.select(F.lit(set_id).cast("int").alias("set_id"), "cluster_id", "cx", "cy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = save(out, spark, "empty_clusters")
    weighted.unpersist()
    return out


def label_cluster_summary(spark: SparkSession, data_dir: str, set_id: int = 1) -> DataFrame:
    """Per dominant label of the report: clusters, questions and median range."""
    report = profile.cluster_report(_assigned(spark, data_dir, set_id))
    return report.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_clusters"), F.sum("size").cast("bigint").alias("n_questions"),
        F.min("median_score").alias("min_median"), F.max("median_score").alias("max_median"))


def report_lines(spark: SparkSession, data_dir: str, set_id: int = 1) -> DataFrame:
    """The report of a saved set as text lines, written as a table and as a
    text file in line order (both below the shared folder)."""
    lines = save(_report_lines(profile.cluster_report(_assigned(spark, data_dir, set_id))), spark, "report_lines")
    write_report_text(lines, new_work_dir(spark, "report_text"))
    return lines


SMALL_SPREAD = replace(DEFAULT, spread=1)


def cluster_report_small_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit with spread 1: the label index becomes x, seeding is uniform."""
    points = read_points(spark, data_dir)
    narrow = points.select("id", tdiv(F.col("x"), F.lit(DEFAULT.spread)).alias("x"), "y")
    run = cluster_points(narrow, SMALL_SPREAD)
    try:
        return save(run.report, spark, "cluster_report_small_spread")
    finally:
        run.release()


def kmeans_reservoir_seeding(spark: SparkSession, data_dir: str, config: ClusterConfig = DEFAULT,
                             seed: int = 42) -> DataFrame:
    """The fit seeded by a random draw per label, then its report.

    Each label gives ``k / labels`` rows drawn uniformly without replacement
    (a random key per row, the least keys kept, which is the distribution a
    correct reservoir sampler yields).  The draw is repeatable for a fixed
    input partitioning and seed.
    """
    points = read_points(spark, data_dir)
    seeds = sampling.collect_reservoir_seeds(points, config, seed)
    run = cluster_points(points, config, seeds=seeds)
    try:
        return save(run.report, spark, "cluster_report_reservoir")
    finally:
        run.release()
