"""Integer k-means against a plain-Python fit, on hand-built and real points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from threadcluster.config import ClusterConfig
from threadcluster.operators import kmeans as km
from threadcluster.operators.nearest import NearestCentroids
from threadcluster.operators.sampling import collect_seeds
from threadcluster.plans import points as point_jobs
from threadcluster.sources.tables import read_centroid_sets, read_points

# Odd points: exact ties between two centroids, repeated points, a negative
# coordinate and a centroid no point is nearest to.
ODD_POINTS = [(1, 0, 0), (2, 10, 0), (3, 10, 0), (4, 5, 0), (5, -7, 3), (6, 100, 100), (7, 100, 100)]
ODD_CENTROIDS = [(0, 0, 0), (1, 10, 0), (2, 10, 0), (3, 1000, 1000)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, x bigint, y bigint")


def test_assignment_ties_go_to_lowest_id(spark):
    got = {r["id"]: (r["cluster_id"], r["dist"])
           for r in km.assign_clusters(_frame(spark, ODD_POINTS), ODD_CENTROIDS).collect()}
    assert got[4] == (0, 25)          # 5 is as far from 0 as from 10
    assert got[2] == (1, 0)           # duplicate centroid 2 never wins
    assert got[6][0] == 1
    arr = np.array([(x, y) for _, x, y in ODD_POINTS], dtype=np.int64)
    assert [got[i][0] for i, _, _ in ODD_POINTS] == brute.assign(arr, ODD_CENTROIDS).tolist()


def test_step_keeps_empty_clusters_and_truncates(spark):
    weighted = km.weighted_points(_frame(spark, ODD_POINTS))
    got = [tuple(r) for r in km.kmeans_step(weighted, ODD_CENTROIDS).collect()]
    arr = np.array([(x, y) for _, x, y in ODD_POINTS], dtype=np.int64)
    want = brute.step(arr, ODD_CENTROIDS)
    assert [(c, cx, cy) for c, _, cx, cy in got] == want
    assert got[2][1] == 0 and got[3][1] == 0      # empty clusters have n = 0
    # cluster 0 holds (0, 0), (5, 0) and (-7, 3): means (-2 div 3, 3 div 3)
    assert got[0][2:] == (0, 1)


def test_step_truncates_toward_zero(spark):
    pts = _frame(spark, [(1, -3, 0), (2, 0, 0)])
    got = km.cluster_means(km.weighted_points(pts), [(0, 0, 0)]).collect()[0]
    assert (got["mx"], got["my"]) == (-1, 0)


def test_flat_and_looped_nearest_agree(spark):
    rng = np.random.default_rng(7)
    pts = [(i, int(x), int(y)) for i, (x, y) in enumerate(rng.integers(-50, 50, size=(300, 2)))]
    cents = [(i, int(x), int(y)) for i, (x, y) in enumerate(rng.integers(-50, 50, size=(40, 2)))]
    df = _frame(spark, pts)
    flat = [r["cluster_id"] for r in km.assign_clusters(df, cents).orderBy("id").collect()]
    saved = km.MAX_FLAT_CENTROIDS
    km.MAX_FLAT_CENTROIDS = 10
    try:
        looped = [r["cluster_id"] for r in km.assign_clusters(df, cents).orderBy("id").collect()]
    finally:
        km.MAX_FLAT_CENTROIDS = saved
    assert flat == looped == brute.assign(np.array([(x, y) for _, x, y in pts]), cents).tolist()


@pytest.mark.parametrize("count, span, columns", [(10_000, 60, 5), (10_000, 100_000, 5), (3, 4, 5), (500, 60, 3000)])
def test_lookup_equals_all_distances(count, span, columns):
    rng = np.random.default_rng(count + span)
    cents = [(n * 2, int(x), int(y)) for n, (x, y) in enumerate(rng.integers(-span, span, size=(count, 2)))]
    x, y = rng.choice(rng.integers(-span, span, columns), 3000), rng.integers(-2 * span, 2 * span, 3000)
    place, dist = NearestCentroids(cents).find(x, y)
    far = np.stack([(x - cx) ** 2 + (y - cy) ** 2 for _, cx, cy in cents], 1)
    assert (place == far.argmin(1)).all() and (dist == far.min(1)).all()


def test_cluster_counts_compare_plain_fits(spark, medium_dir):
    points = read_points(spark, medium_dir)
    arr = np.array([(r["x"], r["y"]) for r in points.select("x", "y").collect()], dtype=np.int64)
    got = {r["k"]: tuple(r)[1:] for r in point_jobs.cluster_count_comparison(spark, medium_dir, (15, 45, 50, 15_000_000)).collect()}
    assert got[50] == got[15_000_000] == (None,) * 4
    for k in (15, 45):
        final, history = brute.fit(arr, collect_seeds(points, ClusterConfig(k=k)))
        dist = np.stack([(arr[:, 0] - cx) ** 2 + (arr[:, 1] - cy) ** 2 for _, cx, cy in final], 1)
        assert got[k] == (len(history), history[-1][1] < 20, len({*dist.argmin(1)}), dist.min(1).sum())


def test_fit_matches_plain_fit_on_real_points(spark, medium_dir):
    points = read_points(spark, medium_dir)
    arr = np.array([(r["x"], r["y"]) for r in points.select("x", "y").collect()], dtype=np.int64)
    sets = read_centroid_sets(spark, medium_dir).where(F.col("set_id") == 2)
    seeds = km.collect_centroids(sets)
    weighted = km.cached(km.weighted_points(points))
    fit = km.fit(weighted, seeds, 20.0, 120)
    weighted.unpersist()
    want, history = brute.fit(arr, seeds)
    assert fit.centroids == want
    assert [(s.iteration, s.total_shift) for s in fit.steps] == history


def test_fit_runs_one_step_past_the_cap(spark):
    weighted = km.weighted_points(_frame(spark, ODD_POINTS))
    fit = km.fit(weighted, [(0, 0, 0), (1, 50, 50)], eta=0.0, max_iter=3, start_iter=9)
    assert [s.iteration for s in fit.steps] == [9]


def test_resume_continues_from_saved_state(spark, medium_dir, tmp_path):
    state = str(tmp_path / "state")
    sets = read_centroid_sets(spark, medium_dir).where(F.col("set_id") == 1)
    start = sets.agg(F.max("saved_iter")).first()[0]
    seeds = km.collect_centroids(sets)
    arr = np.array([(r["x"], r["y"]) for r in read_points(spark, medium_dir).select("x", "y").collect()])
    want, history = brute.fit(arr, seeds, start_iter=start)

    got = sorted(tuple(r) for r in point_jobs.kmeans_resume(spark, medium_dir, state_dir=state).collect())
    assert got == want
    saved = spark.read.parquet(state)
    assert sorted(r["step"] for r in saved.select("step").distinct().collect()) == [i for i, _ in history]

    again = sorted(tuple(r) for r in point_jobs.kmeans_resume(spark, medium_dir, state_dir=state).collect())
    assert again == want


def test_seeding_fails_when_a_label_is_short(spark):
    pts = _frame(spark, [(i, 50000 * (i % 15), i) for i in range(30)])
    with pytest.raises(Exception):
        collect_seeds(pts)
