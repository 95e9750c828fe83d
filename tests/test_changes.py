"""Change-feed rules on a hand-built feed with odd changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import spark_rows
from threadcluster.operators import changes, threads
from threadcluster.operators.scan import SLICE, next_value, slice_rows

POSTINGS = "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tags string"
VERSIONS = ("change_id bigint, id bigint, posting_type int, accepted_answer bigint, parent_id bigint, score int, "
            "tags string, deleted boolean, changed_at timestamp, arrived_at timestamp")


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


BASE = [(1, 1, None, None, 5, "Java"), (1, 1, None, None, 5, "Java"),   # repeated base row
        (2, 10, None, 1, 3, None), (1, 2, None, None, 0, "Python"), (2, 20, None, 2, 4, None),
        (1, 3, None, None, 1, "Ruby")]

# Made-up feed: id 1 changes twice at the same moment (higher change_id wins), id 10 is
# redelivered, id 20 is deleted and a late, older change of it arrives afterwards, id 30 is new.
FEED = [
    (100, 1, 1, None, None, 7, "Scala", False, t(2), t(2)),
    (101, 1, 1, None, None, 8, "Perl", False, t(2), t(2, 1)),
    (102, 10, 2, None, 1, 9, None, False, t(3), t(3)),
    (102, 10, 2, None, 1, 9, None, False, t(3), t(3)),
    (103, 20, 2, None, 2, 4, None, True, t(5), t(5)),
    (104, 20, 2, None, 2, 50, None, False, t(4), t(9)),
    (105, 30, 2, None, 3, 6, None, False, t(6), t(6)),
]


@pytest.fixture()
def base(spark):
    return spark.createDataFrame(BASE, POSTINGS)


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, VERSIONS)


def test_upsert_rules(spark, base, feed):
    got = sorted(tuple(r) for r in changes.upsert_post_versions(base, feed).collect())
    assert got == sorted([
        (1, 1, None, None, 8, "Perl"),        # one row replaces both base rows; tie to change 101
        (2, 10, None, 1, 9, None),            # redelivered change applied once
        (1, 2, None, None, 0, "Python"),      # untouched; its answer 20 is deleted
        (1, 3, None, None, 1, "Ruby"),
        (2, 30, None, 3, 6, None),            # first seen in the feed
    ])


def test_as_of_applies_only_earlier_changes(spark, base, feed):
    got = sorted(tuple(r) for r in changes.postings_as_of(base, feed, dt.datetime(2026, 1, 4, 12)).collect())
    assert (2, 20, None, 2, 50, None) in got and (2, 30, None, 3, 6, None) not in got
    assert [r for r in got if r[1] == 1] == [(1, 1, None, None, 8, "Perl")]


def test_late_changes_are_behind_the_watermark(spark, feed):
    late = {r["change_id"]: r["behind_us"] for r in changes.late_post_versions(feed, 3_600_000_000).collect()}
    # change 104 arrives after a change made on 6 Jan: the watermark is 6 Jan minus one hour
    assert set(late) == {104}
    assert late[104] == int((t(6) - dt.timedelta(hours=1) - t(4)) / dt.timedelta(microseconds=1))


def test_rescore_matches_scoring_from_scratch(spark, base, feed):
    after = changes.upsert_post_versions(base, feed)
    scored = threads.scored_postings(base)
    merged = changes.rescore(scored, base, after, feed.select("id"))
    assert spark_rows(merged) == spark_rows(threads.scored_postings(after))
    assert {r["id"] for r in merged.collect()} == {1, 3}    # question 2 lost its only answer


def test_late_changes_of_one_arrival_time_spread_over_slices(spark):
    """Made-up feed that arrives at a single moment; only the change ids order it."""
    rows = [(n, n, 2, None, 1, 0, None, False, t(1 + n * 7 % 20), t(25)) for n in range(200)]
    feed = spark.createDataFrame(rows, VERSIONS)
    assert slice_rows(feed, ["arrived_at", "change_id"], 8).select(SLICE).distinct().count() > 4
    late, top = {}, None
    for change_id, *_, changed_at, _ in rows:
        if top and changed_at < top - dt.timedelta(hours=1):
            late[change_id] = (top - dt.timedelta(hours=1) - changed_at) // dt.timedelta(microseconds=1)
        top = max(top or changed_at, changed_at)
    assert {r["change_id"]: r["behind_us"] for r in changes.late_post_versions(feed).collect()} == late


@pytest.mark.parametrize("moment", [t(1), t(2), t(4, 12), t(5), t(9)])
def test_history_at_a_moment_is_the_snapshot_of_then(base, feed, moment):
    history = changes.postings_history(base, feed)
    held = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment)))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
    assert spark_rows(held.drop("valid_from", "valid_to")) == spark_rows(changes.postings_as_of(base, feed, moment))


def test_a_posting_with_most_changes_spreads_over_slices(spark):
    """Made-up feed in which one posting has nearly all changes."""
    rows = [(n, 1 if n % 10 else n, 1, None, None, n, None, False, t(1 + n % 25, n % 24), t(27)) for n in range(400)]
    feed = spark.createDataFrame(rows, VERSIONS)
    assert slice_rows(feed, ["id", "changed_at", "change_id"], 8).where("id = 1").select(SLICE).distinct().count() > 4
    want = set()
    for posting in {r[1] for r in rows}:
        own = sorted((r[8], r[0]) for r in rows if r[1] == posting)
        ends = [moment for moment, _ in own[1:]] + [None]
        want |= {(posting, change, end) for (_, change), end in zip(own, ends)}
    found = next_value(feed, ["id"], ["changed_at", "change_id"], "changed_at", "valid_to")
    assert {(r["id"], r["change_id"], r["valid_to"]) for r in found.collect()} == want
