"""Skew-safe building blocks for joins on keys that one group may dominate.

One question thread can hold a large share of all answers, and exact copies of
rows can pile up.  A plain shuffle join sends every row of a key to one task.
The helpers here

* collapse exact copies into one row with a count (the partial aggregation
  runs before the shuffle, so copies never travel), splitting large counts
  into bounded pieces;
* find the hot keys: keys holding at least ``1 / max_hot`` of the rows.  At
  most ``max_hot`` keys can pass that bar, so the hot-key table has a proven
  size bound and is safe to broadcast;
* salt the hot keys: their rows spread over ``salts`` buckets by a hash of
  the row's content, and the other side's rows for those keys are repeated
  once per bucket.  The salt is a pure function of the row, so a retried
  task after a lost executor puts every row in the same bucket again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

WEIGHT = "_w"
SALT = "_salt"
PIECE = "_piece"
HOT = "_hot"

# Largest number of copies one collapsed row carries; bigger counts split
# into several rows so that no single row expands into an unbounded output.
DEFAULT_PIECE_ROWS = 100_000
# Keys with at least 1/DEFAULT_MAX_HOT of the rows are treated as hot.
DEFAULT_MAX_HOT = 1000


def default_salts(df: DataFrame) -> int:
    """Salt buckets for a hot key: one per shuffle partition."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def collapse_copies(df: DataFrame, cols: Sequence[str], piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """One row per distinct ``cols`` with its number of copies in ``_w``.

    A count above ``piece_rows`` is split into pieces of at most that many
    copies, numbered in ``_piece``; the weights of the pieces add up to the
    count.  Nulls compare equal, as in grouping.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(WEIGHT))
    last = F.call_function("div", F.col(WEIGHT) - 1, F.lit(piece_rows))
    pieces = counted.select(*cols, F.col(WEIGHT), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias(PIECE))
    weight = F.least(F.lit(piece_rows).cast("bigint"), F.col(WEIGHT) - F.col(PIECE) * piece_rows)
    return pieces.select(*cols, weight.alias(WEIGHT), F.col(PIECE))


def expand_copies(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """Undo :func:`collapse_copies`: repeat each row ``weight`` times."""
    keep = [c for c in df.columns if c not in (weight, PIECE)]
    return df.select(*keep, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(weight))).alias("_copy")).drop("_copy")


def hot_keys(df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Keys of ``df`` (column ``key``) holding at least ``1/max_hot`` of its rows.

    At most ``max_hot`` keys qualify, which bounds the result for broadcast.
    The total is a scalar subquery, so the whole test stays in one plan.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") * max_hot >= total).select(F.col(key).alias("_hot_key"))


def _flag_hot(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    return df.join(F.broadcast(hot), df[key] == hot["_hot_key"], "left").select(
        *[df[c] for c in df.columns], hot["_hot_key"].isNotNull().alias(HOT))


def salt_rows(df: DataFrame, key: str, hot: DataFrame, salts: int, content: Sequence[str]) -> DataFrame:
    """Add ``_salt``: a content hash modulo ``salts`` on hot keys, else 0."""
    flagged = _flag_hot(df, key, hot)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in content]), F.lit(salts))
    return flagged.withColumn(SALT, F.when(F.col(HOT), bucket).otherwise(F.lit(0).cast("bigint"))).drop(HOT)


def replicate_rows(df: DataFrame, key: str, hot: DataFrame, salts: int) -> DataFrame:
    """Add ``_salt``: every bucket 0..salts-1 on hot keys, else only 0."""
    flagged = _flag_hot(df, key, hot)
    buckets = F.when(F.col(HOT), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))).otherwise(
        F.array(F.lit(0).cast("bigint")))
    return flagged.withColumn(SALT, F.explode(buckets)).drop(HOT)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    big_content: Sequence[str],
    hot: DataFrame | None = None,
    salts: int | None = None,
    max_hot: int = DEFAULT_MAX_HOT,
) -> DataFrame:
    """Join with the skewed side ``big`` on the left.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'; the rows of a hot
    key of ``big`` spread over ``salts`` tasks.  ``big_content`` names columns
    that tell ``big``'s rows apart (after :func:`collapse_copies` they include
    ``_piece``).  The result has ``big``'s columns (and ``small``'s for inner
    and left joins) without the salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    salts = salts or default_salts(big)
    hot = hot if hot is not None else hot_keys(big, big_key, max_hot)
    left = salt_rows(big, big_key, hot, salts, big_content)
    right = replicate_rows(small, small_key, hot, salts).withColumnRenamed(SALT, "_salt_r")
    cond = (left[big_key] == right[small_key]) & (left[SALT] == right["_salt_r"])
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(SALT)
    return joined.drop(SALT, "_salt_r")
