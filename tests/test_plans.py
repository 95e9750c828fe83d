"""Plan shape of the core jobs: no Python in the hot path, filters and
column pruning at the Parquet scan, no gathered lists in the report."""

from __future__ import annotations

import contextlib
import io

import pytest

from threadcluster.operators import kmeans as km, profile
from threadcluster.operators.features import vector_postings
from threadcluster.operators.quality import duplicate_question_ids
from threadcluster.operators.threads import question_answer_pairs, scored_postings
from threadcluster.plans import points as point_jobs
from threadcluster.schemas import POSTINGS
from threadcluster.sources.tables import read_centroids, read_points, read_postings, write_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture()
def postings(spark, small_dir):
    return read_postings(spark, small_dir)


@pytest.mark.parametrize("build", [vector_postings, scored_postings, question_answer_pairs])
def test_posting_jobs_stay_in_the_jvm_and_push_filters(postings, build):
    text = plan_text(build(postings))
    assert not any(node in text for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(posting_type), EqualTo(posting_type,1)" in text
    assert "EqualTo(posting_type,2)" in text
    assert "accepted_answer" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_vector_postings_aggregate_by_hash(postings):
    text = plan_text(vector_postings(postings))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_fit_step_reads_the_cached_weights_without_python(spark, small_dir):
    points = km.cached(read_points(spark, small_dir))
    weighted = km.cached_weights(points)
    points.unpersist()
    cents = km.collect_centroids(read_centroids(spark, small_dir, 1))
    text = plan_text(km.cluster_means(weighted, cents))
    weighted.unpersist()
    assert not any(node in text for node in PYTHON_NODES)
    assert "InMemoryTableScan" in text and "Scan parquet" not in text


def test_report_has_no_python_and_gathers_no_lists(spark, small_dir):
    weighted = km.cached_weights(read_points(spark, small_dir))
    cents = km.collect_centroids(read_centroids(spark, small_dir, 1))
    text = plan_text(profile.cluster_report(profile.assign_weighted(weighted, cents, "w")))
    weighted.unpersist()
    assert not any(node in text for node in PYTHON_NODES)
    assert "collect_list" not in text


@pytest.mark.parametrize("job, want", [
    (point_jobs.label_cluster_summary, [("Java", 1, 2, 11, 11), ("JavaScript", 1, 3, 5, 5)]),
    (point_jobs.kmeans_step, [(0, 3, 0, 5), (1, 2, 50000, 11)]),
])
def test_distances_are_not_computed_on_the_rows_of_the_point_table(spark, tmp_path, job, want):
    points = [(1, 0, 5), (2, 0, 5), (3, 0, 7), (4, 50000, 10), (5, 50000, 12)]
    write_table(spark.createDataFrame(points, "id bigint, x bigint, y bigint"), f"{tmp_path}/question_points.parquet")
    write_table(spark.createDataFrame([(1, 0, 0, 0, 1), (1, 1, 50000, 0, 1)],
                                      "set_id int, cluster_id int, cx bigint, cy bigint, saved_iter int"),
                f"{tmp_path}/centroid_sets.parquet")
    result = job(spark, str(tmp_path), set_id=1)
    assert "Scan parquet" not in plan_text(result)
    assert sorted(map(tuple, result.collect())) == want


def test_duplicate_question_ids_do_not_multiply_the_rows(spark):
    rows = [(1, 7, None, None, 5, "Java"), (1, 7, None, None, 5, "Java"),                                # exact repeat
            (1, 8, None, None, 5, None), (1, 8, None, None, 5, None), (1, 8, None, None, 6, None),
            (1, 8, 80, None, 5, "PHP"), (1, 8, None, None, 5, "php"),
            (1, 9, None, None, 5, "Java"), (2, 9, None, 7, 5, None)]                                     # one question
    result = duplicate_question_ids(spark.createDataFrame(rows, POSTINGS))
    assert "Expand" not in plan_text(result)
    assert result.columns == ["id", "n_rows", "n_versions", "n_tags"]
    assert sorted(map(tuple, result.collect())) == [(7, 2, 1, 1), (8, 5, 4, 3)]
