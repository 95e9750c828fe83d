"""Distributed prefix scans: running sums, running maxima and next values in a global order.

A window ``ORDER BY`` without ``PARTITION BY`` moves every row into one task,
and a window partitioned by a hot group does the same for that group.  The
scan here keeps the work spread out instead:

1. range-partition the rows by all order columns and number the ranges, so a
   hot group, or many rows that share the leading value, span many slices;
2. run the scan as a window within each slice;
3. total each slice per group, carry the totals of earlier slices forward
   with a window over that small table, and add the carry back by a join.

The table of step 3 holds one row per (slice, group) pair present, at most
``slices x groups`` rows.  It is broadcast when there are no groups or the
caller states that the number of groups is bounded (``bounded_groups``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

SLICE = "_slice"
LOCAL = "_local"


def slice_rows(df: DataFrame, order_cols: Sequence[str], slices: int) -> DataFrame:
    """Number contiguous ranges of ``order_cols`` in the column ``_slice``.

    The checkpoint in the shared folder fixes the numbers for every later read
    and computes the input once.
    """
    return df.repartitionByRange(slices, *order_cols).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def next_value(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, out: str,
               slices: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the next row of the same group, null on its last row.

    Slices are ranges of ``(group_cols, order_cols)``, so a hot group spans many of
    them.  The row after a slice's last one is the first row of the next slice, and
    one such row for each slice is all that is sent around.
    """
    slices = slices or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = slice_rows(df, [*group_cols, *order_cols], slices)
    following = Window.partitionBy(SLICE, *group_cols).orderBy(*order_cols)
    firsts = sliced.groupBy(SLICE).agg(F.min(F.struct(*group_cols, *order_cols, F.col(value).alias("_next"))).alias("_first"))
    after = firsts.select(SLICE, F.lead("_first").over(Window.orderBy(SLICE)).alias("_after"))
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_after.{c}"))
    return (sliced.withColumn(LOCAL, F.lead(value).over(following))
            .withColumn("_last", F.lead(F.lit(1)).over(following).isNull())
            .join(F.broadcast(after), SLICE, "left")
            .withColumn(out, F.when(F.col("_last"), F.when(same, F.col("_after._next"))).otherwise(F.col(LOCAL)))
            .drop(SLICE, LOCAL, "_last", "_after"))


def prefix_scan(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str,
    out: str,
    op: str = "sum",
    group_cols: Sequence[str] = (),
    inclusive: bool = True,
    slices: int | None = None,
    bounded_groups: bool = False,
) -> DataFrame:
    """Add ``out``: the running ``op`` ('sum' or 'max') of integer ``value``.

    The scan runs within each group of ``group_cols`` in ascending
    ``order_cols``; ``inclusive`` counts the row itself.  An exclusive sum
    starts at 0, an exclusive maximum is null on the first row of a group.
    ``(group_cols, order_cols)`` must identify rows uniquely.
    """
    if op not in ("sum", "max"):
        raise ValueError("op must be 'sum' or 'max'")
    total = F.sum if op == "sum" else F.max
    slices = slices or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = slice_rows(df, order_cols, slices)
    within = (Window.partitionBy(SLICE, *group_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = sliced.withColumn(LOCAL, total(value).over(within).cast("bigint"))

    totals = sliced.groupBy(SLICE, *group_cols).agg(total(value).cast("bigint").alias("_part"))
    earlier = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(SLICE, *group_cols, total("_part").over(earlier).alias("_carry"))
    if bounded_groups or not group_cols:
        carry = F.broadcast(carry)
    joined = local.join(carry, [SLICE, *group_cols], "left")
    if op == "sum":
        zero = F.lit(0).cast("bigint")
        result = F.coalesce("_carry", zero) + F.coalesce(LOCAL, zero)
    else:
        result = F.greatest("_carry", LOCAL)
    return joined.withColumn(out, result).drop(SLICE, LOCAL, "_carry")
