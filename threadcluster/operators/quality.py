"""Data-quality profiles of the postings: the rows the main job drops or
aborts on, and the dirt that makes them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from threadcluster.config import LABELS
from threadcluster.functions.labels import label_index
from threadcluster.operators.threads import QUESTION, answered_ids, answers, questions
from threadcluster.schemas import POSTING_COLUMNS

NO_TAG = "no_tag"
UNLISTED_TAG = "unlisted_tag"


def posting_type_counts(postings: DataFrame) -> DataFrame:
    """Rows and distinct ids per record kind, with the role the jobs give it."""
    role = (F.when(F.col("posting_type") == 1, F.lit("question"))
            .when(F.col("posting_type") == 2, F.lit("answer"))
            .otherwise(F.lit("ignored")))
    return postings.groupBy("posting_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")
    ).select("posting_type", "n_rows", "n_ids", role.alias("role"))


def duplicate_question_ids(postings: DataFrame) -> DataFrame:
    """Question ids on two or more rows.

    ``n_versions`` counts distinct rows over all six columns and ``n_tags``
    distinct tags, null counted as one value; ``n_versions = 1`` marks exact
    repeats.  Equal rows are counted first, then the versions of each tag: distinct
    counts side by side would hold every row three times in a task's memory.
    """
    versions = questions(postings).groupBy(*postings.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    tags = versions.groupBy("id", "tags").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return (tags.groupBy("id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        F.count(F.lit(1)).alias("n_tags"),
    ).where(F.col("n_rows") >= 2))


def unlisted_tag_counts(postings: DataFrame, labels=LABELS) -> DataFrame:
    """Question tags that are not exactly a label: rows, and rows on answered ids."""
    unlisted = questions(postings).where(
        F.col("tags").isNotNull() & label_index(F.col("tags"), labels).isNull()).select("id", "tags")
    flagged = unlisted.join(answered_ids(postings), F.col("id") == F.col("question_id"), "left")
    return flagged.groupBy("tags").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("question_id").alias("n_answered"))


def invalid_answered_questions(postings: DataFrame, labels=LABELS) -> DataFrame:
    """Answered questions whose tag is null or unlisted, per distinct (id, tags).

    ``n_answers`` counts answer rows naming the id; it is aggregated per
    parent before the join, so the join is one-to-one on the id.
    """
    bad = questions(postings).where(label_index(F.col("tags"), labels).isNull()).select("id", "tags").distinct()
    counts = answers(postings).groupBy("parent_id").agg(F.count(F.lit(1)).alias("n_answers"))
    joined = bad.join(counts, bad["id"] == counts["parent_id"], "inner")
    reason = F.when(F.col("tags").isNull(), F.lit(NO_TAG)).otherwise(F.lit(UNLISTED_TAG))
    return joined.select("id", "tags", reason.alias("reason"), "n_answers")


def accepted_answer_summary(postings: DataFrame) -> DataFrame:
    """Per label: how often the accepted answer is also the best-scored one.

    Columns: ``label``, ``n_accepted`` (questions that accept an answer),
    ``n_missing`` (their accepted answer is not among the thread's answers),
    ``n_best`` (it has the thread's highest score) and ``best_pct``, of those
    not missing.  Answers are aggregated before the joins, so a hot thread
    travels as one row per answer at most.
    """
    asked = (questions(postings).where(F.col("accepted_answer").isNotNull() & F.col("tags").isin(*LABELS))
             .select("id", "tags", "accepted_answer").distinct())
    answered = (answers(postings).groupBy(F.col("parent_id").alias("of_question"), F.col("id").alias("answer_id"))
                .agg(F.max("score").alias("own_score")))
    best = answers(postings).groupBy(F.col("parent_id").alias("of_thread")).agg(F.max("score").alias("best_score"))
    accepted = (F.col("id") == F.col("of_question")) & (F.col("accepted_answer") == F.col("answer_id"))
    found = (asked.join(answered, accepted, "left")
             .join(best, F.col("id") == F.col("of_thread"), "left"))
    n_missing, n_best = F.count_if(F.col("answer_id").isNull()), F.count_if(F.col("own_score") == F.col("best_score"))
    counts = found.groupBy(F.col("tags").alias("label")).agg(
        F.count("*").alias("n_accepted"), n_missing.alias("n_missing"), n_best.alias("n_best"))
    present = F.nullif(F.col("n_accepted") - F.col("n_missing"), F.lit(0))
    return counts.withColumn("best_pct", F.lit(100.0) * F.col("n_best") / present)


def repair_tags(postings: DataFrame) -> DataFrame:
    """``postings`` with question tags brought to the label they name, if any.

    A tag string ``<a><b>`` holds several names, any other string is one name.
    A name matches a label apart from white space at its ends and the case of
    A to Z; of several matches the label listed first counts.
    """
    tags = F.col("tags")
    inner = F.substring(tags, F.lit(2), F.length(tags) - 2)
    bracketed = tags.startswith("<") & tags.endswith(">")
    names = F.when(bracketed, F.split(inner, "><", -1)).otherwise(F.array(tags))
    folded = F.transform(names, lambda name: _lower_ascii(F.btrim(name, F.lit(" \t\r\n"))))
    label = F.coalesce(*[F.when(F.array_contains(folded, label.lower()), F.lit(label)) for label in LABELS])
    repaired = F.when(F.col("posting_type") == QUESTION, F.coalesce(label, tags)).otherwise(tags)
    return postings.select(*[repaired.alias(c) if c == "tags" else F.col(c) for c in POSTING_COLUMNS])


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
