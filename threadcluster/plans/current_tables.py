"""The current postings, and the best answer scores over them, as tables that changes are merged into.

Both tables lie in buckets by a hash of the id (see :mod:`threadcluster.sources.buckets`),
so a batch of changes rewrites only the buckets that hold its postings and the questions
they concern.  Every posting keeps the change that made it, and a deleted one stays as a
mark: changes may then come in any order and more than once, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from threadcluster import schemas
from threadcluster.operators import changes, threads
from threadcluster.operators.kmeans import cached
from threadcluster.sources.buckets import BucketTables, buckets_of, hash_bucket

ROWS_PER_BUCKET = 2_000_000
FEWEST_BUCKETS = 8

_KINDS = {f.name: f.dataType for f in schemas.POST_VERSIONS.fields}
STATE = T.StructType([T.StructField(c, _KINDS[c]) for c in changes.WINNER_COLUMNS])
SCORED = T.StructType([T.StructField("id", T.LongType()), T.StructField("tags", T.StringType()),
                       T.StructField("high_score", T.IntegerType())])


class CurrentTables:
    """The tables ``postings`` and, if ``scores`` is set, ``scored`` below ``path``."""

    def __init__(self, spark: SparkSession, path: str, scores: bool = False):
        self._tables = BucketTables(spark, path, postings=STATE, **({"scored": SCORED} if scores else {}))
        self._scores = scores

    @property
    def batch(self) -> int | None:
        return self._tables.batch

    def start(self, base: DataFrame, rows: int, versions: DataFrame | None = None) -> None:
        """Write the first content: ``base``, with ``versions`` merged into it if given.

        About ``rows`` postings are expected in the end; they decide the number of
        buckets.  Tables that exist already stay as they are.
        """
        if self.batch is not None:
            return
        buckets = max(FEWEST_BUCKETS, rows // ROWS_PER_BUCKET)
        state = changes.as_state(base)
        if versions is not None:
            state = changes.merge_changes(state, changes.winning_changes(versions))
        self._tables.replace("postings", state, hash_bucket("id", buckets), range(buckets))
        if self._scores:
            self._tables.replace("scored", threads.scored_postings(self.postings()), hash_bucket("id", buckets),
                                 range(buckets))
        self._tables.commit(-1)

    def merge(self, versions: DataFrame, batch: int) -> None:
        """Apply ``versions`` as ``batch``.  A batch that counts already is left out."""
        if batch <= self.batch:
            return
        bucket = hash_bucket("id", self._tables.size("postings"))
        winners = cached(changes.winning_changes(versions))
        try:
            touched = buckets_of(winners, bucket)
            before = self._tables.read("postings", touched)
            self._tables.replace("postings", changes.merge_changes(before, winners), bucket, touched)
            if self._scores:
                # The old content stays in its place until the next batch, so it can still be read.
                after = self._tables.read("postings", touched)
                self._rescore(changes.affected_questions(changes.live(before), changes.live(after), winners), bucket)
            self._tables.commit(batch)
        finally:
            winners.unpersist()

    def _rescore(self, affected: DataFrame, bucket) -> None:
        affected = cached(affected.withColumnRenamed("question_id", "id"))
        try:
            touched = buckets_of(affected, bucket)
            kept = self._tables.read("scored", touched).join(affected, "id", "left_anti")
            self._tables.replace("scored", kept.unionByName(changes.score_questions(self.postings(), affected)),
                                 bucket, touched)
        finally:
            affected.unpersist()

    def postings(self) -> DataFrame:
        """The current postings.  Read them before the second merge from now: it reuses their files."""
        return changes.live(self._tables.read("postings"))

    def scored(self) -> DataFrame:
        """The best answer score of every answered question; see :meth:`postings`."""
        return self._tables.read("scored")
