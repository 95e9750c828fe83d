"""Small worked cases: the fit and report examples the job was specified by,
and edge cases of parsing, arithmetic and ties."""

from __future__ import annotations

from dataclasses import replace

import pytest

from threadcluster.config import DEFAULT
from threadcluster.operators import features, kmeans as km, profile, sampling
from threadcluster.sources import lines as line_parser

POINTS = "id bigint, x bigint, y bigint"


def _points(spark, xy):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(xy)], POINTS)


def _report(spark, xy, cents, integer_share=False):
    assigned = profile.assign_weighted(_points(spark, xy), cents)
    return [tuple(r)[1:] for r in profile.cluster_report(assigned, DEFAULT, integer_share).collect()]


def test_pure_clusters_report(spark):
    vs = [0, 50000, 100000, 150000, 200000, 250000, 300000]
    cents = [(i, v, v) for i, v in enumerate(vs)]
    xy = [(v, v) for v in (0, 50000, 100000, 200000, 300000, 250000, 150000) for _ in range(3)]
    assert _report(spark, xy, cents) == [
        ("JavaScript", 100.0, 3, 0), ("Java", 100.0, 3, 50000), ("PHP", 100.0, 3, 100000),
        ("Python", 100.0, 3, 150000), ("C#", 100.0, 3, 200000), ("C++", 100.0, 3, 250000),
        ("Ruby", 100.0, 3, 300000)]


@pytest.mark.parametrize("cents, xy, start, want", [
    ([(0, 100, 100)], [(200, 200), (400, 400), (600, 600)], 2, [(0, 400, 400)]),
    ([(0, 100, 100), (1, 500, 500)], [(200, 200), (400, 400), (800, 800)], 1, [(0, 200, 200), (1, 600, 600)]),
])
def test_one_step_fits(spark, cents, xy, start, want):
    weighted = km.weighted_points(_points(spark, xy))
    fit = km.fit(weighted, cents, eta=20.0, max_iter=1, start_iter=start)
    assert fit.centroids == want and len(fit.steps) == 1


def test_step_keeps_empty_cluster_and_breaks_ties_low(spark):
    weighted = km.weighted_points(_points(spark, [(200, 200), (300, 300), (400, 400)]))
    step = km.kmeans_step(weighted, [(0, 100, 100), (1, 500, 500), (2, 1000, 1000)]).collect()
    assert [(r["cluster_id"], r["cx"], r["cy"]) for r in step] == [(0, 250, 250), (1, 400, 400), (2, 1000, 1000)]


def test_mixed_cluster_profile(spark):
    xy = [(0, 1), (0, 2), (0, 5), (50000, 10)]
    cents = [(0, 0, 0)]
    mean = km.cluster_means(km.weighted_points(_points(spark, xy)), cents).collect()[0]
    assert (mean["mx"], mean["my"]) == (12500, 4)
    assert _report(spark, xy, cents) == [("JavaScript", 75.0, 4, 3)]
    assert _report(spark, xy, cents, integer_share=True) == [("JavaScript", 0.0, 4, 3)]


def test_negative_truncation(spark):
    xy = [(0, -1), (0, -2)]
    mean = km.cluster_means(km.weighted_points(_points(spark, xy)), [(0, 0, 0)]).collect()[0]
    assert (mean["mx"], mean["my"]) == (0, -1)
    assert _report(spark, xy, [(0, 0, 0)]) == [("JavaScript", 100.0, 2, -1)]


def test_label_tie_goes_to_lower_index(spark):
    assert _report(spark, [(0, 1), (50000, 1)], [(0, 0, 0)]) == [("JavaScript", 50.0, 2, 1)]


def test_duplicate_centroids(spark):
    assert _report(spark, [(0, 4), (0, 6)], [(0, 0, 5), (1, 0, 5)]) == [("JavaScript", 100.0, 2, 5)]


def test_strict_threshold_runs_a_second_step(spark):
    fit = km.fit(km.weighted_points(_points(spark, [(2, 4)])), [(0, 0, 0)], eta=20.0, max_iter=120)
    assert [s.total_shift for s in fit.steps] == [20, 0]


def test_bad_seeding(spark):
    full = _points(spark, [(50000 * lab, i) for lab in range(15) for i in range(3)])
    assert len(sampling.collect_seeds(full)) == 45
    with pytest.raises(ValueError):
        sampling.collect_seeds(full, replace(DEFAULT, k=44))
    short = _points(spark, [(50000 * lab, i) for lab in range(15) for i in range(3 if lab else 2)])
    with pytest.raises(Exception):
        sampling.collect_seeds(short)
    missing = _points(spark, [(50000 * lab, i) for lab in range(14) for i in range(3)])
    with pytest.raises(Exception):
        sampling.collect_seeds(missing)


# Made-up dump lines for the test.
DUMP = ["1,1,11,,5,Java", "2,11,,1,7,", "2,12,,1,3", "1,2,,,9,Python", "2,21,,2,-4,", "2,22,,2,-1,",
        "1,3,,,2,Scala", "2,41,,99,50,", "1,5,,,-2,JavaScript,extra", "2,51,,5,0,", "3,6,,,1,PHP"]


def _vectors(spark, extra=(), on_invalid="drop"):
    raw = spark.createDataFrame([(v,) for v in [*DUMP, *extra]], "value string")
    postings = line_parser.load_postings_from_lines(raw, on_invalid=on_invalid)
    return sorted(tuple(r) for r in features.vector_postings(postings, DEFAULT, on_invalid).collect())


def test_dump_gives_three_points(spark):
    assert _vectors(spark) == [(1, 50000, 7), (2, 150000, 0), (5, 0, 0)]


@pytest.mark.parametrize("extra", [
    ["1,x,,,0,PHP"], ["1,7,,, 5,PHP"], ["1,7,,"], [""], ["2,71,,,4,"],
    ["1,7,,,0,java", "2,71,,7,4,"], ["1,7,,,0,", "2,71,,7,4,"],
])
def test_bad_lines_raise_when_strict_and_drop_otherwise(spark, extra):
    assert _vectors(spark, extra) == [(1, 50000, 7), (2, 150000, 0), (5, 0, 0)]
    with pytest.raises(Exception):
        _vectors(spark, extra, on_invalid="error")


def test_unanswered_unlisted_tag_does_not_raise(spark):
    assert _vectors(spark, ["1,7,,,0,java"], on_invalid="error") == [(1, 50000, 7), (2, 150000, 0), (5, 0, 0)]
