"""Jobs over the typed postings table: threads, scores, points and profiles.

Each job reads ``<data_dir>/postings.parquet`` with its declared types and
composes the operators of :mod:`threadcluster.operators.threads`,
:mod:`threadcluster.operators.features` and
:mod:`threadcluster.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadcluster.config import DEFAULT
from threadcluster.functions.labels import label_of_x
from threadcluster.operators import features, profile, quality, threads
from threadcluster.plans.changes import save
from threadcluster.sources.tables import read_postings


def select_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.select_questions(read_postings(spark, data_dir))


def select_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.select_answers(read_postings(spark, data_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.question_label_index(read_postings(spark, data_dir))


def question_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.question_answer_pairs(read_postings(spark, data_dir))


def grouped_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.grouped_postings(read_postings(spark, data_dir))


def scored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.scored_postings(read_postings(spark, data_dir))


def vector_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of the fit, written as a table in the shared folder."""
    return save(features.vector_postings(read_postings(spark, data_dir)), spark, "question_points")


def check_row_count(spark: SparkSession, data_dir: str, expected: int | None = None) -> DataFrame:
    """Point count against ``expected``; fails the job when they differ."""
    points = features.vector_postings(read_postings(spark, data_dir))
    return features.require_row_count(points, expected)


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.thread_sizes(read_postings(spark, data_dir))


def largest_threads(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return threads.largest_threads(read_postings(spark, data_dir), n)


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.orphan_answers(read_postings(spark, data_dir))


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.unanswered_questions(read_postings(spark, data_dir))


def parentless_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.parentless_answers(read_postings(spark, data_dir))


def invalid_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_answered_questions(read_postings(spark, data_dir))


def duplicate_question_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_question_ids(read_postings(spark, data_dir))


def posting_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.posting_type_counts(read_postings(spark, data_dir))


def unlisted_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unlisted_tag_counts(read_postings(spark, data_dir))


def _labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = features.vector_postings(read_postings(spark, data_dir))
    return points.select(label_of_x(F.col("x"), DEFAULT.spread).alias("label"), "y")


def label_high_score_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: answered questions, exact median and maximum best score.

    The median ranks the distinct scores of each label by a distributed
    prefix sum of their multiplicities; labels are at most 15 groups.
    """
    points = _labelled_points(spark, data_dir)
    weighted = points.groupBy("label", "y").agg(F.count(F.lit(1)).alias("w"))
    medians = profile.weighted_median(weighted, ["label"], "y", "w", "median_score",
                                      bounded_groups=True, bounded_values=True)
    stats = weighted.groupBy("label").agg(F.sum("w").cast("bigint").alias("n_questions"),
                                          F.max("y").alias("max_score"))
    return stats.join(medians, "label").select("label", "n_questions", "median_score", "max_score")


def approx_label_high_score_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: exact count and a sketch median within rank error n / 10000."""
    points = _labelled_points(spark, data_dir)
    return profile.approx_median(points, ["label"], "y", count_out="n_questions").select(
        "label", F.col("n_questions").cast("bigint"), "approx_median")


def label_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered questions per label and power-of-two band of best answer score."""
    return features.score_histogram(features.vector_postings(read_postings(spark, data_dir)))


def accepted_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_answer_summary(read_postings(spark, data_dir))


def repair_posting_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings with repaired question tags, written as a table."""
    return save(quality.repair_tags(read_postings(spark, data_dir)), spark, "postings_repaired")
