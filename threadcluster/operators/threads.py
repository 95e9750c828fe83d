"""Questions, answers and the threads that join them.

Postings hold questions (``posting_type`` 1) and answers (2) in one table;
other record kinds are ignored.  An answer belongs to the question whose
``id`` equals its ``parent_id``.  One thread can hold a large share of all
answers, so the operators aggregate answers per parent before joining
(partial aggregation absorbs the hot thread on the map side), and the only
row-per-pair join salts its hot keys (see :mod:`threadcluster.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from threadcluster.config import LABELS
from threadcluster.functions.labels import label_index
from threadcluster.operators import skew

QUESTION, ANSWER = 1, 2


def questions(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("posting_type") == QUESTION)


def answers(postings: DataFrame) -> DataFrame:
    """Answer rows with a parent; answers without one are left out."""
    return postings.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull())


def parentless_answers(postings: DataFrame) -> DataFrame:
    """Answers with a null parent_id; repeated rows kept."""
    return postings.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNull()).select(
        "id", "score", "tags")


def require_no_parentless_answers(postings: DataFrame) -> None:
    """Fail as a strict load does when an answer has no parent."""
    bad = parentless_answers(postings).limit(1).collect()
    if bad:
        raise ValueError(f"answer {bad[0]['id']} has no parent_id")


def select_questions(postings: DataFrame) -> DataFrame:
    """All question rows keyed by their own id; repeated rows kept."""
    return questions(postings).select(
        F.col("id").alias("question_id"), "accepted_answer", "score", "tags")


def select_answers(postings: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """All answer rows keyed by the question they answer; repeated rows kept.

    Answers with a null parent_id are left out, or fail the job with
    ``on_invalid='error'``.  Whether the parent exists does not matter here.
    """
    if on_invalid == "error":
        require_no_parentless_answers(postings)
    return answers(postings).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"), "score")


def answered_ids(postings: DataFrame) -> DataFrame:
    """Distinct parent ids named by answers (``question_id``)."""
    return answers(postings).select(F.col("parent_id").alias("question_id")).distinct()


def question_ids(postings: DataFrame) -> DataFrame:
    """Distinct ids that have at least one question row (``question_id``)."""
    return questions(postings).select(F.col("id").alias("question_id")).distinct()


def representative_questions(postings: DataFrame, labels=LABELS) -> DataFrame:
    """One question row per id: ``id, tags, score, n_rows``.

    Where an id has several differing rows, the one with a listed label (the
    lowest index) is preferred, then the smallest tag, then the lowest score,
    so the choice is repeatable.  ``n_rows`` counts all rows of the id.
    """
    idx = label_index(F.col("tags"), labels)
    rep = F.min(F.struct(idx.isNull().alias("unlisted"), idx.alias("label_idx"),
                         F.col("tags").alias("tags"), F.col("score").alias("score")))
    grouped = questions(postings).groupBy("id").agg(rep.alias("_rep"), F.count(F.lit(1)).alias("n_rows"))
    return grouped.select("id", F.col("_rep.tags").alias("tags"), F.col("_rep.score").alias("score"), "n_rows")


def question_answer_pairs(postings: DataFrame, salts: int | None = None,
                          max_hot: int = skew.DEFAULT_MAX_HOT) -> DataFrame:
    """Inner join of question rows to answer rows on ``parent_id = id``.

    One row per matching (question row, answer row); repeated rows on either
    side multiply.  Exact copies are collapsed with counts before the join and
    the hot threads are salted, so no task holds a whole large thread.
    """
    q = skew.collapse_copies(
        questions(postings).select(F.col("id").alias("question_id"), "tags",
                                   F.col("score").alias("question_score")),
        ["question_id", "tags", "question_score"],
    ).withColumnRenamed(skew.WEIGHT, "_wq").withColumnRenamed(skew.PIECE, "_pq")
    a = skew.collapse_copies(
        answers(postings).select(F.col("parent_id").alias("_parent"), F.col("id").alias("answer_id"),
                                 F.col("score").alias("answer_score")),
        ["_parent", "answer_id", "answer_score"],
    )
    joined = skew.salted_join(a, q, "_parent", "question_id", "inner",
                              big_content=["_parent", "answer_id", "answer_score", skew.PIECE],
                              salts=salts, max_hot=max_hot)
    weighted = joined.select("question_id", "tags", "question_score", "answer_id", "answer_score",
                             (F.col(skew.WEIGHT) * F.col("_wq")).alias(skew.WEIGHT))
    return skew.expand_copies(weighted)


def grouped_postings(postings: DataFrame, salts: int | None = None) -> DataFrame:
    """One row per answered question with all its answer entries.

    ``n_pairs`` is (question rows of the id) x (answer rows naming it), and
    ``answers`` holds one ``(answer_id, score)`` entry per pair.  Answers are
    gathered per parent in two levels: first per (parent, content bucket), so
    a large thread is collected by many tasks, then the bucket lists are
    concatenated.  Only the final thread row itself is as large as its thread.
    """
    salts = salts or skew.default_salts(postings)
    a = skew.collapse_copies(
        answers(postings).select("parent_id", F.col("id").alias("answer_id"), "score"),
        ["parent_id", "answer_id", "score"],
    )
    entry = F.struct(F.col("answer_id"), F.col("score"))
    bucket = F.pmod(F.xxhash64("answer_id", "score", skew.PIECE), F.lit(salts))
    level1 = a.groupBy("parent_id", bucket.alias("_bucket")).agg(
        F.flatten(F.collect_list(F.array_repeat(entry, F.col(skew.WEIGHT).cast("int")))).alias("_entries"),
        F.sum(skew.WEIGHT).alias("_n"),
    )
    threads = level1.groupBy("parent_id").agg(
        F.flatten(F.collect_list("_entries")).alias("_entries"), F.sum("_n").alias("_n"))
    reps = representative_questions(postings)
    joined = reps.join(threads, reps["id"] == threads["parent_id"], "inner")
    return joined.select(
        F.col("id").alias("question_id"), "tags", F.col("score").alias("question_score"),
        (F.col("_n") * F.col("n_rows")).alias("n_pairs"),
        F.flatten(F.array_repeat(F.col("_entries"), F.col("n_rows").cast("int"))).cast(
            "array<struct<answer_id:bigint,score:int>>").alias("answers"),
    )


def best_answer_scores(postings: DataFrame) -> DataFrame:
    """Highest answer score per parent id (``parent_id, best``).

    Partial aggregation computes a maximum per map task before the shuffle,
    so a hot thread sends one row per task, not one per answer.
    """
    return answers(postings).groupBy("parent_id").agg(F.max("score").alias("best"))


def scored_postings(postings: DataFrame, labels=LABELS) -> DataFrame:
    """Best answer score of each answered question, floored at zero.

    One row per question id that some answer names: ``id, tags, high_score``.
    Aggregating before joining makes the join one-to-one on the question id.
    Tags are carried as written, unchecked.
    """
    reps = representative_questions(postings, labels)
    best = best_answer_scores(postings)
    joined = reps.join(best, reps["id"] == best["parent_id"], "inner")
    return joined.select("id", "tags", F.greatest(F.col("best"), F.lit(0)).cast("int").alias("high_score"))


def thread_sizes(postings: DataFrame) -> DataFrame:
    """Answers per answered question: ``question_id, n_answers, n_answer_ids``.

    Both counts aggregate per parent before the semi-join that keeps only ids
    with a question row, so repeated question rows do not multiply them.
    """
    sizes = answers(postings).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.countDistinct("id").alias("n_answer_ids"))
    qids = question_ids(postings)
    kept = sizes.join(qids, sizes["parent_id"] == qids["question_id"], "left_semi")
    return kept.select(F.col("parent_id").alias("question_id"), "n_answers", "n_answer_ids")


def largest_threads(postings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` threads with the most answer rows, ties to the lower id.

    A top-n report: each task keeps its own best ``n`` before the final merge.
    """
    top = thread_sizes(postings).orderBy(F.desc("n_answers"), "question_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_answers"), "question_id"))
    return top.select(rank.cast("int").alias("thread_rank"), "question_id", "n_answers")


def orphan_answers(postings: DataFrame, salts: int | None = None,
                   max_hot: int = skew.DEFAULT_MAX_HOT) -> DataFrame:
    """Answers whose parent has no question row; repeated rows kept."""
    a = skew.collapse_copies(
        answers(postings).select(F.col("id").alias("answer_id"), "parent_id", "score"),
        ["answer_id", "parent_id", "score"],
    )
    orphans = skew.salted_join(a, question_ids(postings), "parent_id", "question_id", "left_anti",
                               big_content=["answer_id", "parent_id", "score", skew.PIECE],
                               salts=salts, max_hot=max_hot)
    return skew.expand_copies(orphans)


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """Question rows whose id no answer names; repeated rows kept.

    Question ids are nearly unique, so a plain join to the distinct answered ids is even.
    """
    q = questions(postings).select("id", "score", "tags")
    return q.join(answered_ids(postings), F.col("id") == F.col("question_id"), "left_anti")
