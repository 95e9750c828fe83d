"""The change feed of postings: deduplication, upsert, point-in-time views,
late arrivals and incremental rescoring.

A change carries the full state of one posting after it.  Per posting id the
winning change is the one with the greatest ``changed_at``, ties to the
greatest ``change_id``; arrival order plays no part, so late changes still
apply and a change older than the current winner changes nothing.  Picking
the winner is a ``max`` over a struct, which Spark aggregates partially on the
map side, so a posting that changes very often costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from threadcluster.operators import threads
from threadcluster.operators.scan import next_value, prefix_scan
from threadcluster.schemas import POSTING_COLUMNS

STATE_FIELDS = ["posting_type", "accepted_answer", "parent_id", "score", "tags", "deleted"]
WINNER_COLUMNS = ["id", "changed_at", "change_id", *STATE_FIELDS]


def dedup_post_versions(versions: DataFrame) -> DataFrame:
    """One row per change id; redelivered copies are identical rows."""
    return versions.dropDuplicates(["change_id"])


def winning_changes(versions: DataFrame) -> DataFrame:
    """The winning change per posting id: ``id, changed_at, change_id, ...state``.

    Copies of a change are equal, so the maximum ignores them without a
    separate deduplication pass.
    """
    best = F.max(F.struct("changed_at", "change_id", *STATE_FIELDS))
    return versions.groupBy("id").agg(best.alias("_w")).select(
        "id", *[F.col(f"_w.{c}").alias(c) for c in WINNER_COLUMNS[1:]])


def apply_winners(base: DataFrame, winners: DataFrame) -> DataFrame:
    """The base postings with every changed id replaced by its winner.

    Ids with no change keep all their base rows; a deleted winner removes the
    id; ids first seen in the feed are added.
    """
    kept = base.join(winners.select("id"), "id", "left_anti")
    live = winners.where(~F.col("deleted")).select(*POSTING_COLUMNS)
    return kept.select(*POSTING_COLUMNS).unionByName(live)


def upsert_post_versions(base: DataFrame, versions: DataFrame) -> DataFrame:
    """The current postings after merging the whole change feed into ``base``."""
    return apply_winners(base, winning_changes(versions))


def as_state(base: DataFrame) -> DataFrame:
    """``base`` as postings with the change that made them, which is null for rows of a dump."""
    return base.select("id", F.lit(None).cast("timestamp").alias("changed_at"),
                       F.lit(None).cast("bigint").alias("change_id"), *STATE_FIELDS[:-1], F.lit(False).alias("deleted"))


def merge_changes(state: DataFrame, winners: DataFrame) -> DataFrame:
    """``state`` (see :func:`as_state`) after the ``winners`` of some changes.

    A deleted posting stays as a mark, so an older change that comes later doesn't
    bring it back.  Merging the same changes again changes nothing.
    """
    best = winning_changes(state.where("change_id IS NOT NULL").unionByName(winners))
    return state.where("change_id IS NULL").join(best.select("id"), "id", "left_anti").unionByName(best)


def live(state: DataFrame) -> DataFrame:
    """The postings of a ``state`` that aren't deleted."""
    return state.where(~F.col("deleted")).select(*POSTING_COLUMNS)


def postings_as_of(base: DataFrame, versions: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The postings with only the changes made at or before ``as_of`` applied.

    The time filter is a plain comparison on ``changed_at``, so it reaches
    the Parquet scan as a pushed filter.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    return upsert_post_versions(base, versions.where(F.col("changed_at") <= cutoff))


def late_post_versions(versions: DataFrame, delay_us: int = 3_600_000_000) -> DataFrame:
    """Changes whose event time is behind the watermark when they arrive.

    Changes are taken in arrival order (``arrived_at``, then ``change_id``);
    the watermark before a change is the greatest earlier ``changed_at``
    minus ``delay_us``.  The running maximum is a distributed prefix scan over
    range slices of the arrival order, so no task holds the whole feed.
    """
    scanned = prefix_scan(_arrivals(dedup_post_versions(versions)), ["_arrival", "change_id"], "_event", "_before",
                          op="max", inclusive=False)
    return _behind(scanned, F.col("_before"), delay_us)


def late_by_day(arrivals: DataFrame, day: Column, before: dict[int, int], delay_us: int) -> DataFrame:
    """:func:`late_post_versions` for the ``arrivals`` of some days, each change once.

    ``before`` gives the latest event time (in microseconds) of all days before
    each ``day``; the first day has none.
    """
    scanned = prefix_scan(_arrivals(arrivals).withColumn("_day", day), ["_arrival", "change_id"], "_event", "_before",
                          op="max", group_cols=["_day"], inclusive=False, bounded_groups=True)
    earlier = arrivals.sparkSession.createDataFrame([*before.items()], "_day int, _earlier bigint")
    return _behind(scanned.join(F.broadcast(earlier), "_day", "left"), F.greatest("_before", "_earlier"), delay_us)


def _arrivals(changes: DataFrame) -> DataFrame:
    return changes.select("change_id", "id", "changed_at", "arrived_at",
                          F.unix_micros("changed_at").alias("_event"), F.unix_micros("arrived_at").alias("_arrival"))


def _behind(scanned: DataFrame, latest: Column, delay_us: int) -> DataFrame:
    """The changes whose event time lies more than the delay before the ``latest`` earlier one."""
    watermark = latest - F.lit(delay_us)
    return scanned.where(F.col("_event") < watermark).select(
        "change_id", "id", "changed_at", "arrived_at", (watermark - F.col("_event")).alias("behind_us"))


def affected_questions(before: DataFrame, after: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Question ids whose score can differ between two snapshots.

    They are the changed ids themselves (a question's tag may change) and the
    parents named by changed answers, both before and after the change (an
    answer can move to another question or be deleted).
    """
    ids = changed_ids.select("id").distinct()

    def parents(snapshot: DataFrame) -> DataFrame:
        return threads.answers(snapshot).join(ids, "id", "left_semi").select(
            F.col("parent_id").alias("question_id"))

    own = ids.select(F.col("id").alias("question_id"))
    return own.unionByName(parents(before)).unionByName(parents(after)).distinct()


def score_questions(postings: DataFrame, ids: DataFrame) -> DataFrame:
    """:func:`threads.scored_postings` for the questions with these ``ids`` only."""
    own = threads.questions(postings).join(ids, "id", "left_semi").select(*POSTING_COLUMNS)
    theirs = threads.answers(postings).join(ids, F.col("parent_id") == ids["id"], "left_semi")
    return threads.scored_postings(own.unionByName(theirs.select(*POSTING_COLUMNS)))


def rescore(scored: DataFrame, before: DataFrame, after: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Bring a table of best answer scores from ``before`` to ``after``.

    Only the affected questions are recomputed, from the rows of ``after``
    that concern them; the rest of ``scored`` is kept as it is.  Questions
    that lose all answers leave the table, newly answered ones join it.
    """
    affected = affected_questions(before, after, changed_ids).withColumnRenamed("question_id", "id")
    return (scored.join(affected, "id", "left_anti").select("id", "tags", "high_score")
            .unionByName(score_questions(after, affected)))


def postings_history(base: DataFrame, versions: DataFrame) -> DataFrame:
    """Every state of every posting with the period in which it held.

    ``valid_from`` is null for the base rows and ``valid_to`` for states that
    still hold.  A deletion ends a state and gives none, and a change that is
    replaced at its own moment never held.
    """
    held = (next_value(dedup_post_versions(versions), ["id"], ["changed_at", "change_id"], "changed_at", "valid_to")
            .where(~F.col("deleted") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))))
            .select(*POSTING_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to"))
    first = versions.groupBy(F.col("id").alias("changed_id")).agg(F.min("changed_at").alias("valid_to"))
    before = base.join(first, F.col("id") == F.col("changed_id"), "left").select(
        *POSTING_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return before.unionByName(held)
