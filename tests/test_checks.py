"""Checks that must fail a job whatever the caller does with the result."""

from __future__ import annotations

import pytest

from threadcluster.operators.features import require_row_count
from threadcluster.operators.sampling import sample_stratified, sample_uniform


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame([(1, 0, 5), (2, 0, 6), (3, 50000, 7)], "id bigint, x bigint, y bigint")


def test_short_samples_fail_under_count(points):
    with pytest.raises(Exception, match="fewer than 2 rows"):
        sample_stratified(points, 2).count()
    with pytest.raises(Exception, match="fewer than 4 rows"):
        sample_uniform(points, 4).count()
    assert sample_stratified(points, 1).count() == 2
    assert sample_uniform(points, 3).count() == 3


def test_row_count_is_returned_as_counted(points):
    assert require_row_count(points, 3).first().asDict() == {"actual": 3, "expected": 3, "ok": True}
    with pytest.raises(ValueError, match="incorrect number of points"):
        require_row_count(points, 4)
