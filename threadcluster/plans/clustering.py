"""The main job: postings in, a profile of integer k-means clusters out.

Steps: best answer score per answered question (aggregated before the join),
one point per question (label index x spread, score), seeds by a seeded
stratified sample, Lloyd steps on the distinct points with their
multiplicities, and a profile of every non-empty cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from threadcluster.config import DEFAULT, ClusterConfig
from threadcluster.functions.labels import label_of_x
from threadcluster.operators import kmeans as km
from threadcluster.operators.features import require_row_count, vector_postings
from threadcluster.operators.profile import assign_weighted, cluster_report
from threadcluster.operators.sampling import collect_seeds
from threadcluster.plans.changes import save, upsert_post_versions
from threadcluster.session import new_work_dir
from threadcluster.sources.lines import ingest_lines
from threadcluster.sources.report_text import report_lines, write_report_text
from threadcluster.sources.tables import read_posting_lines, read_postings


@dataclass
class ClusterRun:
    """A finished fit: its points, the cached weighted points and the report."""

    points: DataFrame
    weighted: DataFrame
    fit: km.KMeansFit
    report: DataFrame

    def assignments(self, config: ClusterConfig = DEFAULT) -> DataFrame:
        """Final cluster of every point, with its decoded label."""
        cluster, _ = km.nearest(self.fit.centroids)
        return self.points.select(
            "id", "x", "y", cluster.cast("int").alias("cluster_id"),
            label_of_x(F.col("x"), config.spread, config.labels).alias("label"))

    def release(self) -> None:
        self.weighted.unpersist()
        self.points.unpersist()


def cluster_points(points: DataFrame, config: ClusterConfig = DEFAULT, expected: int | None = None,
                   integer_share: bool = False, seeds: list[km.Centroid] | None = None,
                   keep_points: bool = False) -> ClusterRun:
    """Seed, fit and profile ``points`` (``id, x, y``).

    ``points`` is cached while seeds and weights are drawn from it; the fit
    and the report run on the distinct points with their multiplicities,
    which give the same steps and profiles.  ``keep_points`` keeps the point
    cache until :meth:`ClusterRun.release`, for jobs that assign every point
    afterwards; otherwise it is dropped before the fit.
    """
    points = km.cached(points)
    try:
        weighted = km.cached_weights(points)
        if expected is not None:  # counted on the distinct points, so the check costs no scan of its own
            require_row_count(weighted, expected, weight="w")
        seeds = seeds if seeds is not None else collect_seeds(points, config)
    except Exception:
        points.unpersist()
        raise
    if not keep_points:
        points.unpersist()
    fit = km.fit(weighted, seeds, config.eta, config.max_iter)
    report = cluster_report(assign_weighted(weighted, fit.centroids, "w"), config, integer_share)
    return ClusterRun(points, weighted, fit, report)


def cluster_postings(postings: DataFrame, config: ClusterConfig = DEFAULT, expected: int | None = None,
                     on_invalid: str = "drop", integer_share: bool = False,
                     keep_points: bool = False) -> ClusterRun:
    """The main job on typed postings."""
    points = vector_postings(postings, config, on_invalid)
    return cluster_points(points, config, expected, integer_share, keep_points=keep_points)


# Jobs over the tables of a data folder ------------------------------------

def _save(df: DataFrame, name: str) -> DataFrame:
    return save(df, df.sparkSession, name)


def cluster_report_from_postings(spark, data_dir: str, expected: int | None = None) -> DataFrame:
    """The main job on ``postings``; the report is written as a table."""
    run = cluster_postings(read_postings(spark, data_dir), expected=expected)
    try:
        return _save(run.report, "cluster_report")
    finally:
        run.release()


def cluster_report_from_lines(spark, data_dir: str, expected: int | None = None,
                              on_invalid: str = "drop") -> DataFrame:
    """The main job end to end on the raw dump ``posting_lines``.

    Rejected lines go to a quarantine table with their reason; the report is
    written as a table and as fixed-width text.  ``on_invalid='error'``
    aborts on the first bad line or row instead, as a strict load does.
    """
    lines = read_posting_lines(spark, data_dir)
    postings, _ = ingest_lines(lines, new_work_dir(spark, "parsed_lines"), on_invalid)
    run = cluster_postings(postings, expected=expected, on_invalid=on_invalid)
    try:
        report = _save(run.report, "cluster_report")
    finally:
        run.release()
    write_report_text(report_lines(report), new_work_dir(spark, "cluster_report_text"))
    return report


def question_clusters(spark, data_dir: str) -> DataFrame:
    """Final cluster of every answered question; written as a table."""
    run = cluster_postings(read_postings(spark, data_dir), keep_points=True)
    try:
        return _save(run.assignments().select("id", "x", "y", "cluster_id", "label"), "question_clusters")
    finally:
        run.release()


def report_consistency_check(spark, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Check the main report against its points; fails the job unless ok.

    ``points`` rows of the point table, ``reported`` the summed sizes,
    ``clusters`` the report rows; ok also needs every share in (0, 100] and
    every median within the score range.
    """
    run = cluster_postings(read_postings(spark, data_dir), config, keep_points=True)
    try:
        # The points themselves, not the weights that the report was made from.
        stats = run.points.agg(F.count(F.lit(1)).alias("points"), F.max("y").alias("max_y"))
        rep = run.report.agg(
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("reported"),
            F.count(F.lit(1)).alias("clusters"),
            F.coalesce(F.min((F.col("label_pct") > 0) & (F.col("label_pct") <= 100)
                             & (F.col("median_score") >= 0)), F.lit(True)).alias("_in_range"),
            F.max("median_score").alias("_max_median"))
        s, r = stats.collect()[0], rep.collect()[0]
    finally:
        run.release()
    points = int(s["points"] or 0)
    ok = (points == r["reported"] and r["clusters"] <= len(run.fit.centroids) and bool(r["_in_range"])
          and (r["_max_median"] is None or r["_max_median"] <= s["max_y"]))
    if not ok:
        raise ValueError(f"report does not match its points: {s}, {r}")
    return spark.createDataFrame([(points, int(r["reported"]), int(r["clusters"]), ok)],
                                 "points bigint, reported bigint, clusters bigint, ok boolean")


def cluster_report_current(spark, data_dir: str) -> DataFrame:
    """The main report on the snapshot after the change feed is merged in."""
    run = cluster_postings(upsert_post_versions(spark, data_dir))
    try:
        return _save(run.report, "cluster_report_current")
    finally:
        run.release()


def cluster_drift(spark, data_dir: str, config: ClusterConfig = DEFAULT) -> DataFrame:
    """How far each centroid moves from the base postings to the current ones.

    The fit on the current postings starts from the base centroids, so a
    cluster keeps its number.  ``shift`` is the squared distance.
    """
    base = cluster_postings(read_postings(spark, data_dir), config)
    base.release()
    now = cluster_points(vector_postings(upsert_post_versions(spark, data_dir), config), config, seeds=base.fit.centroids)
    now.release()
    before = km.centroids_frame(spark, base.fit.centroids).select(
        "cluster_id", F.col("cx").alias("base_cx"), F.col("cy").alias("base_cy"))
    moved = before.join(km.centroids_frame(spark, now.fit.centroids), "cluster_id")
    dx, dy = F.col("cx") - F.col("base_cx"), F.col("cy") - F.col("base_cy")
    return moved.select("cluster_id", "base_cx", "base_cy", "cx", "cy", (dx * dx + dy * dy).alias("shift"))
