"""Questions, answers and threads on hand-built postings with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.rows import spark_rows
from threadcluster.operators import features, skew, threads

SCHEMA = "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tags string"

# Made-up postings: a hot thread (question 1), a repeated question row, a
# question id with two differing rows, an all-negative thread, an orphan
# answer, a parentless answer, an unanswered question and other record kinds.
POSTINGS = (
    [(1, 1, None, None, 5, "Java"), (1, 1, None, None, 5, "Java")]
    + [(2, 100 + i, None, 1, i % 7 - 2, None) for i in range(60)]
    + [(2, 100, None, 1, -2, None)]                      # exact repeat of an answer row
    + [(1, 2, None, None, 1, "java"), (1, 2, None, None, 3, "Python")]
    + [(2, 300, None, 2, 4, None)]
    + [(1, 3, None, None, 0, "Scala"), (2, 301, None, 3, -5, None), (2, 302, None, 3, -1, None)]
    + [(2, 303, None, 999, 8, None), (2, 304, None, None, 2, None)]
    + [(1, 4, None, None, 2, "Ruby"), (4, 400, None, 1, 9, None), (5, 401, None, None, 1, "Java")]
)


@pytest.fixture()
def postings(spark):
    return spark.createDataFrame(POSTINGS, SCHEMA)


def _pairs_brute():
    qs = [p for p in POSTINGS if p[0] == 1]
    ans = [p for p in POSTINGS if p[0] == 2 and p[3] is not None]
    return Counter((q[1], q[5], q[4], a[1], a[4]) for q in qs for a in ans if a[3] == q[1])


@pytest.mark.parametrize("max_hot", [0, 1, 1000])
def test_pairs_match_brute_force_with_and_without_salting(postings, max_hot):
    got = Counter(tuple(r) for r in threads.question_answer_pairs(postings, salts=4, max_hot=max_hot).collect())
    assert got == _pairs_brute()


def test_grouped_postings_hold_every_pair(postings):
    rows = {r["question_id"]: r for r in threads.grouped_postings(postings, salts=3).collect()}
    pairs = _pairs_brute()
    assert set(rows) == {1, 2, 3}
    for qid, row in rows.items():
        want = Counter()
        for (q, _, _, aid, ascore), n in pairs.items():
            if q == qid:
                want[(aid, ascore)] += n
        assert Counter((e["answer_id"], e["score"]) for e in row["answers"]) == want
        assert row["n_pairs"] == sum(want.values())
    assert rows[2]["tags"] == "Python"          # the listed row of the two


def test_scores_floor_at_zero_and_skip_orphans(postings):
    got = {r["id"]: (r["tags"], r["high_score"]) for r in threads.scored_postings(postings).collect()}
    assert got == {1: ("Java", 4), 2: ("Python", 4), 3: ("Scala", 0)}


def test_vector_postings_drop_unlisted_and_keep_one_row_per_id(postings):
    got = sorted(tuple(r) for r in features.vector_postings(postings).collect())
    assert got == [(1, 50000, 4), (2, 150000, 4), (3, 500000, 0)]


def test_strict_vector_postings_fail_on_parentless_answer(postings):
    with pytest.raises(Exception):
        features.vector_postings(postings, on_invalid="error").collect()


@pytest.mark.parametrize("max_hot", [0, 1000])
def test_anti_joins(postings, max_hot):
    orphans = Counter(tuple(r) for r in threads.orphan_answers(postings, salts=4, max_hot=max_hot).collect())
    assert orphans == Counter({(303, 999, 8): 1})
    unanswered = Counter(tuple(r) for r in threads.unanswered_questions(postings).collect())
    assert unanswered == Counter({(4, 2, "Ruby"): 1})


def test_thread_sizes_count_repeats_once_per_row(postings):
    got = {r["question_id"]: (r["n_answers"], r["n_answer_ids"]) for r in threads.thread_sizes(postings).collect()}
    assert got == {1: (61, 60), 2: (1, 1), 3: (2, 2)}


def test_collapse_and_expand_round_trip(spark):
    rows = [(1, "a")] * 7 + [(2, "b")] + [(3, None)] * 2
    df = spark.createDataFrame(rows, "k int, v string")
    back = skew.expand_copies(skew.collapse_copies(df, ["k", "v"], piece_rows=3))
    assert spark_rows(back) == spark_rows(df)
