"""Properties of the fit on generated points: weighted and unweighted steps
agree, results do not depend on partitioning, sizes add up."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tests import brute
from threadcluster.operators import kmeans as km, profile

coords = st.integers(min_value=-60, max_value=60)
point_lists = st.lists(st.tuples(coords, coords), min_size=1, max_size=40)
centroid_lists = st.lists(st.tuples(coords, coords), min_size=1, max_size=6)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, xy, parts=1):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(xy)], "id bigint, x bigint, y bigint")
    return df.repartition(parts) if parts > 1 else df


@SETTINGS
@given(xy=point_lists, cents=centroid_lists, parts=st.integers(min_value=1, max_value=5))
def test_step_equals_plain_step_weighted_or_not(spark, xy, cents, parts):
    cents = [(i, x, y) for i, (x, y) in enumerate(cents)]
    df = _frame(spark, xy, parts)
    weighted = [(r["cluster_id"], r["cx"], r["cy"]) for r in km.kmeans_step(km.weighted_points(df), cents).collect()]
    ones = df.select("x", "y", F.lit(1).cast("bigint").alias("w"))
    unweighted = [(r["cluster_id"], r["cx"], r["cy"]) for r in km.kmeans_step(ones, cents).collect()]
    want = brute.step(np.array(xy, dtype=np.int64), cents)
    assert weighted == unweighted == want
    assert len(weighted) == len(cents)


@SETTINGS
@given(xy=point_lists, cents=centroid_lists, parts=st.integers(min_value=1, max_value=5))
def test_sizes_add_up_and_medians_do_not_depend_on_partitioning(spark, xy, cents, parts):
    cents = [(i, x, y) for i, (x, y) in enumerate(cents)]
    one = profile.assign_weighted(_frame(spark, xy), cents)
    many = profile.assign_weighted(_frame(spark, xy, parts), cents)
    sizes = {r["cluster_id"]: r["size"] for r in profile.cluster_sizes(many).collect()}
    assert sum(sizes.values()) == len(xy)
    med_one = sorted(tuple(r) for r in profile.cluster_medians(one).collect())
    med_many = sorted(tuple(r) for r in profile.cluster_medians(many).collect())
    scan_many = sorted(tuple(r) for r in profile.weighted_median(many, ["cluster_id"], "y", "w", "median_score").collect())
    assert med_one == med_many == scan_many
    owner = brute.assign(np.array(xy, dtype=np.int64), cents)
    want = sorted((int(c), brute.median([y for (_, y), o in zip(xy, owner) if o == c])) for c in set(owner.tolist()))
    assert med_many == want
