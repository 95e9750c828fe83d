"""Points for the fit: one ``(x, y)`` per answered question.

``x`` is the label index times the spread and ``y`` the best answer score
floored at zero.  Answered questions whose tag is missing or unlisted cannot
be placed; they are left out, or fail the job in strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadcluster.config import DEFAULT, ClusterConfig
from threadcluster.functions.labels import label_index, label_name
from threadcluster.operators.threads import best_answer_scores, questions, require_no_parentless_answers


def question_label_index(postings: DataFrame, labels=DEFAULT.labels) -> DataFrame:
    """Every question row with ``label_idx``, its tag's position in the labels."""
    return questions(postings).select("id", "tags", label_index(F.col("tags"), labels).alias("label_idx"))


def question_labels(postings: DataFrame, labels=DEFAULT.labels) -> DataFrame:
    """``id, label_idx`` per question id: the lowest listed label among its rows.

    Null when no row of the id carries a listed tag.  An integer minimum, so
    the aggregation is hash-based with a partial step on the map side.
    """
    idx = label_index(F.col("tags"), labels)
    return questions(postings).groupBy("id").agg(F.min(idx).alias("label_idx"))


def vector_postings(postings: DataFrame, config: ClusterConfig = DEFAULT, on_invalid: str = "drop") -> DataFrame:
    """``id, x, y`` per answered question with a listed label.

    Questions and answers are each aggregated per id before the join, so
    the join is one-to-one and both sides arrive hash-partitioned on the
    question id, which the join reuses without another shuffle.  With
    ``on_invalid='error'`` the job fails on an answer without parent or an
    answered question whose tag is null or unlisted, as a strict load does.
    """
    best = best_answer_scores(postings)
    scored = question_labels(postings, config.labels).join(best, F.col("id") == F.col("parent_id"), "inner")
    if on_invalid == "error":
        require_no_parentless_answers(postings)
        bad = scored.where(F.col("label_idx").isNull()).select("id").limit(1).collect()
        if bad:
            raise ValueError(f"answered question {bad[0]['id']} has no listed label")
    elif on_invalid != "drop":
        raise ValueError("on_invalid must be 'drop' or 'error'")
    return scored.where(F.col("label_idx").isNotNull()).select(
        "id",
        (F.col("label_idx").cast("bigint") * config.spread).alias("x"),
        F.greatest(F.col("best"), F.lit(0)).cast("bigint").alias("y"),
    )


def check_row_count(points: DataFrame, expected: int | None = None, weight: str | None = None) -> DataFrame:
    """One row ``actual, expected, ok``; ok when expected is null or equal.

    ``weight`` names a column that says how many points a row stands for.
    """
    actual = F.sum(weight) if weight else F.count(F.lit(1))
    exp = F.lit(expected).cast("bigint")
    return points.agg(actual.alias("actual")).select(
        "actual", exp.alias("expected"), (exp.isNull() | (F.col("actual") == exp)).alias("ok"))


def require_row_count(points: DataFrame, expected: int | None, weight: str | None = None) -> DataFrame:
    """Run :func:`check_row_count` and fail the job unless ok."""
    checked = check_row_count(points, expected, weight)
    row = checked.first()
    if not row["ok"]:
        raise ValueError(f"incorrect number of points: {row['actual']}, expected {row['expected']}")
    return points.sparkSession.createDataFrame([row], checked.schema)


def label_point_counts(points: DataFrame, config: ClusterConfig = DEFAULT) -> DataFrame:
    """One row per label, empty labels included: ``label, x, n_points, enough``.

    ``enough`` is whether the label can give its ``k / labels`` seeds.
    """
    spark = points.sparkSession
    per_label = max(1, config.k // len(config.labels))
    labels = spark.range(len(config.labels)).select(
        label_name(F.col("id"), config.labels).alias("label"),
        (F.col("id") * config.spread).alias("x"))
    counts = points.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    joined = labels.join(counts, "x", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select("label", "x", n.alias("n_points"), (n >= per_label).alias("enough"))


def require_enough_points(points: DataFrame, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Fail seeding when some label has fewer points than its seeds."""
    counts = label_point_counts(points, config)
    short = counts.where(~F.col("enough")).collect()
    if short:
        raise ValueError("labels without enough points to seed: "
                         + ", ".join(f"{r['label']} ({r['n_points']})" for r in short))
    return counts


def point_multiplicity(points: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with ``weight``, the number of rows carrying it.

    The weighted table gives the same k-means steps as the full one, with one
    row per distinct point; partial aggregation builds it on the map side.
    """
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight"))


def score_histogram(points: DataFrame, config: ClusterConfig = DEFAULT) -> DataFrame:
    """Points per label and power-of-two score bucket.

    ``label, bucket, min_score, max_score, n_questions``: bucket 0 holds the
    score 0, bucket ``b >= 1`` the scores ``2^(b-1)`` to ``2^b - 1``.  The
    bucket is the bit length of the score, exact for any 64-bit value, and
    the counts are one partial aggregation.
    """
    bucket = F.when(F.col("y") <= 0, F.lit(0)).otherwise(F.length(F.bin(F.col("y")))).cast("int")
    counted = points.groupBy(F.call_function("div", F.col("x"), F.lit(config.spread)).alias("_idx"),
                             bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_questions"))
    one = F.lit(1).cast("bigint")
    low = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.call_function("shiftleft", one, F.col("bucket") - 1))
    high = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.call_function("shiftleft", one, F.col("bucket")) - 1)
    return counted.select(label_name(F.col("_idx"), config.labels).alias("label"), "bucket",
                          low.cast("bigint").alias("min_score"), high.cast("bigint").alias("max_score"),
                          "n_questions")
