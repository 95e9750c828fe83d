"""Late changes of the feed, kept right while the feed is read in any order.

Whether a change is late depends on all changes that arrived before it, also on those
that the stream reads afterwards.  So the changes are kept by the day they arrived on,
with the latest event time of each day.  A batch recomputes only the days that it adds
to, and the days whose latest earlier event time it moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadcluster import schemas
from threadcluster.operators import changes
from threadcluster.operators.kmeans import cached
from threadcluster.schemas import T
from threadcluster.sources.buckets import BucketTables, buckets_of
from threadcluster.sources.manifest import input_dir
from threadcluster.streaming.jobs import run_to_end
from threadcluster.streaming.sources import table_stream

_ARRIVALS = T.StructType([f for f in schemas.POST_VERSIONS.fields
                          if f.name in ("change_id", "id", "changed_at", "arrived_at")])
_LATE = T.StructType([*_ARRIVALS.fields, T.StructField("behind_us", T.LongType())])
_TOPS = T.StructType([T.StructField("day", T.IntegerType()), T.StructField("top", T.LongType())])


def tops_before(tops: dict[int, int]) -> dict[int, int]:
    """For each day but the first, the latest event time of all days before it."""
    before, top = {}, None
    for day in sorted(tops):
        if top is not None:
            before[day] = top
        top = tops[day] if top is None else max(top, tops[day])
    return before


class LateChanges:
    """The table of late changes below ``path``, with what is needed to keep it right."""

    def __init__(self, spark: SparkSession, path: str, delay: dt.timedelta):
        self._tables = BucketTables(spark, path, arrivals=_ARRIVALS, late=_LATE, tops=_TOPS)
        self._delay_us = delay // dt.timedelta(microseconds=1)

    def merge(self, batch: DataFrame, number: int) -> None:
        """Take in a batch of changes; one that counts already is left out."""
        tables, day = self._tables, F.unix_date(F.to_date("arrived_at"))
        if tables.batch is not None and number <= tables.batch:
            return
        new = cached(batch.select(*_ARRIVALS.names))
        try:
            touched = buckets_of(new, day)
            arrivals = tables.read("arrivals", touched).unionByName(new).dropDuplicates(["change_id"])
            tables.replace("arrivals", arrivals, day, touched)
        finally:
            new.unpersist()
        old = {r["day"]: r["top"] for r in tables.read("tops").collect()}
        of_day = tables.read("arrivals", touched).groupBy(day.alias("day")).agg(F.max(F.unix_micros("changed_at")).alias("top"))
        tops = old | {r["day"]: r["top"] for r in of_day.collect()}
        before, after = tops_before(old), tops_before(tops)
        stale = sorted({*touched} | {d for d in tops if before.get(d) != after.get(d)})
        late = changes.late_by_day(tables.read("arrivals", stale), day, after, self._delay_us)
        tables.replace("late", late, day, stale)
        tables.replace("tops", batch.sparkSession.createDataFrame([*tops.items()], _TOPS), F.lit(0), [0])
        tables.commit(number)

    def read(self) -> DataFrame:
        """The late changes among all that were read so far."""
        return self._tables.read("late")


def stream_late_post_versions(spark: SparkSession, data_dir: str, delay: dt.timedelta = dt.timedelta(hours=1),
                              work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The changes behind the watermark of the feed, which is read as a stream in any order.

    After every batch the table equals :func:`threadcluster.plans.changes.late_post_versions`
    over the changes read so far.
    """
    work_dir = work_dir or input_dir(spark, "stream_late_post_versions", data_dir, delay, growing=["post_versions*"])
    table = LateChanges(spark, f"{work_dir}/tables", delay)
    run_to_end(table_stream(spark, data_dir, "post_versions", schemas.POST_VERSIONS, max_files)
               .writeStream.foreachBatch(table.merge).option("checkpointLocation", f"{work_dir}/_checkpoint"))
    return table.read()
