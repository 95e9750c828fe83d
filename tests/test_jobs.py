"""The fitted jobs end to end, checked against a plain-Python fit."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests import brute
from tests.rows import spark_rows
from threadcluster.config import LABELS
from threadcluster.operators import sampling
from threadcluster.plans import clustering, points as point_jobs, postings as posting_jobs
from threadcluster.sources.tables import read_points, read_postings


def _report_from(points, centroids, x_label):
    owner = brute.assign(points, centroids)
    rows = []
    for cid in sorted(set(owner.tolist())):
        mine = points[owner == cid]
        labels = Counter(x_label(int(x)) for x in mine[:, 0])
        best = min(labels, key=lambda lab: (-labels[lab], LABELS.index(lab)))
        rows.append((cid, best, 100.0 * labels[best] / len(mine), len(mine), brute.median(mine[:, 1].tolist())))
    return sorted(rows, key=lambda r: (r[4], r[0]))


def test_kmeans_trace_and_summary_agree_with_plain_fit(spark, medium_dir):
    df = read_points(spark, medium_dir)
    arr = np.array([(r["x"], r["y"]) for r in df.select("x", "y").collect()], dtype=np.int64)
    seeds = sampling.collect_seeds(df)
    want, history = brute.fit(arr, seeds)
    assert sorted(tuple(r) for r in point_jobs.kmeans(spark, medium_dir).collect()) == want
    trace = point_jobs.kmeans_trace(spark, medium_dir).collect()
    totals = sorted({(r["iteration"], r["total_shift"]) for r in trace})
    assert totals == history
    assert all(r["converged"] == (r["iteration"] == history[-1][0] and history[-1][1] < 20) for r in trace)
    summary = point_jobs.kmeans_convergence_summary(spark, medium_dir).collect()[0]
    assert (summary["steps"], summary["last_iteration"], summary["final_total_shift"]) == (
        len(history), history[-1][0], history[-1][1])


def test_small_spread_report_matches_plain_fit(spark, medium_dir):
    pts = read_points(spark, medium_dir).orderBy("id").collect()
    arr = np.array([(r["x"] // 50000, r["y"]) for r in pts], dtype=np.int64)
    uniform = sampling.sample_uniform(read_points(spark, medium_dir), 45, 42).orderBy("sample_rank").collect()
    seeds = [(i, r["x"] // 50000, r["y"]) for i, r in enumerate(uniform)]
    final, _ = brute.fit(arr, seeds)
    want = _report_from(arr, final, lambda x: LABELS[x])
    got = [tuple(r) for r in point_jobs.cluster_report_small_spread(spark, medium_dir).collect()]
    assert [(c, lab, round(p, 9), n, m) for c, lab, p, n, m in got] == [
        (c, lab, round(p, 9), n, m) for c, lab, p, n, m in want]


def test_question_clusters_add_up_to_report(spark, small_dir):
    report = {r["cluster_id"]: r["size"] for r in clustering.cluster_report_from_postings(spark, small_dir).collect()}
    members = clustering.question_clusters(spark, small_dir)
    sizes = Counter(r["cluster_id"] for r in members.select("cluster_id").collect())
    assert dict(sizes) == report
    assert members.count() == posting_jobs.vector_postings(spark, small_dir).count()


def test_consistency_check_passes(spark, small_dir):
    row = clustering.report_consistency_check(spark, small_dir).collect()[0]
    assert row["ok"] and row["points"] == row["reported"] and row["clusters"] <= 45


def test_row_count_check_fails_the_job_on_mismatch(spark, small_dir):
    ok = posting_jobs.check_row_count(spark, small_dir).collect()[0]
    assert ok["ok"] and ok["expected"] is None
    with pytest.raises(ValueError):
        posting_jobs.check_row_count(spark, small_dir, expected=ok["actual"] + 1)


def test_reservoir_seeded_report_covers_every_point(spark, small_dir):
    rows = point_jobs.kmeans_reservoir_seeding(spark, small_dir).collect()
    assert 0 < len(rows) <= 45
    assert sum(r["size"] for r in rows) == read_points(spark, small_dir).count()
    assert all(0 < r["label_pct"] <= 100 for r in rows)


def test_report_from_lines_equals_report_of_loaded_lines(spark, small_dir):
    from threadcluster.plans import lines as line_jobs
    loaded = line_jobs.load_postings_from_lines(spark, small_dir)
    want = clustering.cluster_postings(loaded).report
    assert spark_rows(clustering.cluster_report_from_lines(spark, small_dir)) == spark_rows(want)


def test_current_report_uses_merged_snapshot(spark, small_dir):
    from threadcluster.plans import changes as change_jobs
    want = clustering.cluster_postings(change_jobs.upsert_post_versions(spark, small_dir)).report
    assert spark_rows(clustering.cluster_report_current(spark, small_dir)) == spark_rows(want)


def test_drift_is_the_move_between_two_fits(spark, small_dir):
    moved = clustering.cluster_drift(spark, small_dir).collect()
    base = clustering.cluster_postings(read_postings(spark, small_dir))
    base.release()
    assert sorted((r["base_cx"], r["base_cy"]) for r in moved) == sorted((x, y) for _, x, y in base.fit.centroids)
    assert [r["shift"] for r in moved] == [
        (r["cx"] - r["base_cx"]) ** 2 + (r["cy"] - r["base_cy"]) ** 2 for r in moved]
