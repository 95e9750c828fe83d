"""Cluster profiles, sampling, approximate answers and the report text."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from threadcluster.config import LABELS
from threadcluster.operators import kmeans as km, profile, sampling
from threadcluster.plans import points as point_jobs, postings as posting_jobs
from threadcluster.sources.report_text import report_lines
from threadcluster.sources.tables import read_centroid_sets, read_points


def _points(spark, data_dir):
    return [tuple(r) for r in read_points(spark, data_dir).collect()]


def _cluster_values(spark, data_dir, set_id):
    pts = _points(spark, data_dir)
    cents = km.collect_centroids(read_centroid_sets(spark, data_dir).where(F.col("set_id") == set_id))
    owner = brute.assign(np.array([(x, y) for _, x, y in pts]), cents)
    values = defaultdict(list)
    for (_, x, y), c in zip(pts, owner):
        values[int(c)].append(y)
    return values


def test_weighted_median_on_odd_values(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 5, 1), ("a", 10, 1),   # even count: (2 + 5) div 2
            ("b", -3, 2), ("b", 0, 1),                              # -3, -3, 0 -> -3
            ("c", -3, 1), ("c", 0, 1),                              # (-3 + 0) div 2 toward zero
            ("d", 7, 5)]
    df = spark.createDataFrame(rows, "g string, v bigint, w bigint")
    got = {r["g"]: r["m"] for r in profile.weighted_median(df, ["g"], "v", "w", "m").collect()}
    assert got == {"a": 3, "b": -3, "c": -1, "d": 7}


@pytest.mark.parametrize("set_id", [1, 3, 5])
def test_exact_medians_match_sorting(spark, medium_dir, set_id):
    values = _cluster_values(spark, medium_dir, set_id)
    got = {r["cluster_id"]: r["median_score"] for r in point_jobs.cluster_medians(spark, medium_dir, set_id).collect()}
    assert got == {c: brute.median(v) for c, v in values.items()}


def test_approx_cluster_medians_within_stated_rank(spark, medium_dir):
    values = _cluster_values(spark, medium_dir, 1)
    for r in point_jobs.approx_cluster_medians(spark, medium_dir, 1).collect():
        v = sorted(values[r["cluster_id"]])
        n = len(v)
        assert r["n"] == n
        mid, slack = math.ceil(n / 2), math.ceil(n / 100)
        ranks = [i + 1 for i, y in enumerate(v) if y == r["approx_median"]]
        assert ranks and min(abs(rk - mid) for rk in ranks) <= slack


def test_approx_label_medians_within_stated_rank(spark, medium_dir):
    pts = [tuple(r) for r in posting_jobs.vector_postings(spark, medium_dir).collect()]
    by_label = defaultdict(list)
    for _, x, y in pts:
        by_label[LABELS[x // 50000]].append(y)
    rows = posting_jobs.approx_label_high_score_medians(spark, medium_dir).collect()
    assert {r["label"] for r in rows} == set(by_label)
    for r in rows:
        v = sorted(by_label[r["label"]])
        assert r["n_questions"] == len(v)
        mid, slack = math.ceil(len(v) / 2), math.ceil(len(v) / 100)
        ranks = [i + 1 for i, y in enumerate(v) if y == r["approx_median"]]
        assert ranks and min(abs(rk - mid) for rk in ranks) <= slack


def test_approx_distinct_within_five_percent(spark, medium_dir):
    exact = defaultdict(set)
    rows = Counter()
    for _, x, y in _points(spark, medium_dir):
        exact[x].add(y)
        rows[x] += 1
    for r in point_jobs.approx_distinct_points(spark, medium_dir).collect():
        assert r["n_points"] == rows[r["x"]]
        assert abs(r["approx_distinct_y"] - len(exact[r["x"]])) <= 0.05 * len(exact[r["x"]])


def test_sampling_ranks_by_seeded_md5(spark, medium_dir):
    pts = _points(spark, medium_dir)
    key = {i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i, _, _ in pts}
    strata = defaultdict(list)
    for i, x, y in pts:
        strata[x].append(i)
    want = {i for ids in strata.values() for i in sorted(ids, key=key.get)[:3]}
    df = read_points(spark, medium_dir)
    got = {r["id"] for r in sampling.sample_stratified(df, 3, 42).collect()}
    assert got == want
    again = {r["id"] for r in sampling.sample_stratified(df.repartition(13), 3, 42).collect()}
    assert again == want
    uniform = [r["id"] for r in sampling.sample_uniform(df.repartition(5), 45, 42).orderBy("sample_rank").collect()]
    assert uniform == sorted(key, key=key.get)[:45]


def test_sampling_fails_on_a_short_stratum(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 50000, 0)], "id bigint, x bigint, y bigint")
    with pytest.raises(Exception):
        sampling.sample_stratified(df, 2, 42).collect()


def test_report_text_format(spark):
    report = spark.createDataFrame(
        [(0, "Java", 100.0, 42, 3), (1, "Objective-C", 0.0, 7, 1), (2, "C#", 66.65, 1234567890, 12345678),
         (3, "Python", 12.25, 5, 3)],
        "cluster_id int, label string, label_pct double, size bigint, median_score bigint")
    lines = [r["line"] for r in report_lines(report).orderBy("line_no").collect()]
    assert lines == [
        "Resulting clusters:",
        "  Score  Dominant language (%percent)  Questions",
        "=" * 48,
        "      1  Objective-C       (0.0  %)            7",
        "      3  Java              (100.0%)           42",
        "      3  Python            (12.3 %)            5",
        "12345678  C#                (66.7 %)      1234567890",
    ]


def test_report_lines_job_writes_the_text_in_line_order(spark, small_dir):
    from pathlib import Path

    from threadcluster.session import shared_dir

    lines = [r["line"] for r in point_jobs.report_lines(spark, small_dir).orderBy("line_no").collect()]
    written = sorted(Path(shared_dir(spark).removeprefix("file:")).glob("report_text-*/part-*"),
                     key=lambda p: p.stat().st_mtime)
    assert written
    assert written[-1].read_text().splitlines() == lines
    assert lines[0] == "Resulting clusters:" and len(lines) > 3


def test_score_histogram_buckets_by_bit_length(spark):
    from threadcluster.operators.features import score_histogram

    ys = [0, 0, 1, 2, 3, 4, 7, 8, 1023, 1024, 40000]
    pts = spark.createDataFrame([(i, 50000, y) for i, y in enumerate(ys)] + [(99, 0, 5)], "id bigint, x bigint, y bigint")
    got = {(r["label"], r["bucket"]): (r["min_score"], r["max_score"], r["n_questions"])
           for r in score_histogram(pts).collect()}
    want = Counter(("Java", 0 if y == 0 else y.bit_length()) for y in ys)
    want[("JavaScript", 3)] += 1
    assert {k: v[2] for k, v in got.items()} == dict(want)
    for (_, b), (lo, hi, _) in got.items():
        assert (lo, hi) == ((0, 0) if b == 0 else (2 ** (b - 1), 2 ** b - 1))


def test_reservoir_seeds_draw_three_real_points_per_label(spark, medium_dir):
    df = read_points(spark, medium_dir)
    pts = {(x, y) for _, x, y in _points(spark, medium_dir)}
    seeds = sampling.collect_reservoir_seeds(df, seed=7)
    assert [c for c, _, _ in seeds] == list(range(45))
    assert Counter(x for _, x, _ in seeds) == {50000 * lab: 3 for lab in range(15)}
    assert all((x, y) in pts for _, x, y in seeds)
    assert sampling.collect_reservoir_seeds(df, seed=7) == seeds
