"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

LINES = T.StructType([T.StructField("value", T.StringType(), False)])

POSTINGS = T.StructType([
    T.StructField("posting_type", T.IntegerType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("accepted_answer", T.LongType(), True),
    T.StructField("parent_id", T.LongType(), True),
    T.StructField("score", T.IntegerType(), False),
    T.StructField("tags", T.StringType(), True),
])

POSTING_COLUMNS = [f.name for f in POSTINGS.fields]

POST_VERSIONS = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("posting_type", T.IntegerType(), False),
    T.StructField("accepted_answer", T.LongType(), True),
    T.StructField("parent_id", T.LongType(), True),
    T.StructField("score", T.IntegerType(), False),
    T.StructField("tags", T.StringType(), True),
    T.StructField("deleted", T.BooleanType(), False),
    T.StructField("changed_at", T.TimestampType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
])

POST_VERSION_COLUMNS = [f.name for f in POST_VERSIONS.fields]

POINTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("x", T.LongType(), False),
    T.StructField("y", T.LongType(), False),
])

CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("cx", T.LongType(), False),
    T.StructField("cy", T.LongType(), False),
])

CENTROID_SETS = T.StructType([
    T.StructField("set_id", T.IntegerType(), False),
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("cx", T.LongType(), False),
    T.StructField("cy", T.LongType(), False),
    T.StructField("saved_iter", T.IntegerType(), False),
])

REPORT = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("label_pct", T.DoubleType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("median_score", T.LongType(), False),
])

TRACE = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("old_cx", T.LongType(), False),
    T.StructField("old_cy", T.LongType(), False),
    T.StructField("cx", T.LongType(), False),
    T.StructField("cy", T.LongType(), False),
    T.StructField("shift", T.LongType(), False),
    T.StructField("total_shift", T.LongType(), False),
    T.StructField("converged", T.BooleanType(), False),
])
