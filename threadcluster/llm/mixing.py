"""Mixing sources to target weights with a cap on repetition.

Every source has a weight and shares a word budget by it.  A source that would
be repeated more often than allowed is clamped at that limit, and the excess is
shared by weight among the others until none is above its limit.  A source's
target is then met by whole repetitions of all its documents and, for the
fraction that is left, by documents in the order of a seeded hash.  Documents stay
whole: the one at the cut is taken if that lands nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadcluster.llm.rows import is_small, text_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SLICE_ROWS = 50_000  # documents of one slice of a source's order, about; a task sorts one slice at a time


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with each source's ``target`` in words.

    Weights repeat over the sources in code-point order, a null source last.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sources
              .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .select("source", "source_size", weight.cast("double").alias("weight"),
                      (F.col("source_size") * float(max_epochs)).alias("limit"))
              .checkpoint())
    total, all_weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = budget_share * (total or 0)
    level, clamped = budget / (all_weight or 1), 0
    while True:  # each pass clamps at least one more source, or ends
        above = F.col("limit") <= F.lit(level) * F.col("weight")
        count, spent, free = ranked.agg(
            F.count(F.when(above, 1)), F.sum(F.when(above, F.col("limit"))),
            F.sum(F.when(~above, F.col("weight")))).first()
        if count == clamped or not free:
            break
        clamped, level = count, (budget - (spent or 0.0)) / free
    return ranked.select("source", "source_size",
                         F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def _place(seed: int) -> Column:
    """The document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), text_key())


def plan_mix(docs: DataFrame, seed: int = 0, weights=WEIGHTS, budget_share: float = BUDGET_SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """What the mix takes of each source; one row per source.

    Columns: ``source``, ``source_size`` and ``target`` (words), ``rounds``
    (whole repetitions of every document), ``cut`` (the place in the seeded
    order before which documents are taken once more; null: none) and
    ``cut_taken`` (whether the document at the cut is taken too).
    """
    sized = docs.select("source", word_count().alias("size"), _place(seed).alias("place")).checkpoint()
    slice_no = F.shiftright("place", 63 - (sized.count() // SLICE_ROWS).bit_length())
    slices = (sized.groupBy("source", slice_no.alias("slice")).agg(F.sum("size").alias("words"))).checkpoint()
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, budget_share, max_epochs)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = (targets.withColumn("rounds", rounds)
               .withColumn("rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long"))
               .checkpoint())

    # The slice of the source's order in which the running total reaches the rest ...
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    rest = targets.select(F.col("source").alias("of_source"), "rest")
    reached = (slices.withColumn("upto", F.sum("words").over(by_slice))
               .join(rest, F.col("source").eqNullSafe(F.col("of_source")))
               .where("upto >= rest and upto - words < rest")
               .select("of_source", F.col("slice").alias("of_slice"),
                       (F.col("rest") - F.col("upto") + F.col("words")).alias("wanted")))
    # ... and the document in it.  Rows that repeat id and text share one place.
    by_place = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.broadcast(reached) if is_small(targets) else reached  # at most one row per source
    cuts = (sized.join(reached, F.col("source").eqNullSafe(F.col("of_source")) & (slice_no == F.col("of_slice")))
            .groupBy("source", "place", "wanted").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(by_place))
            .where("upto >= wanted and upto - words < wanted")
            .select(F.col("source").alias("of_source"), F.col("place").alias("cut"),
                    ((F.col("wanted") - F.col("upto")) * 2 + F.col("words") >= 0).alias("cut_taken")))
    return (targets.join(cuts, F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("source", "source_size", "target", "rounds", "cut", "cut_taken").checkpoint())


def _planned(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``docs`` as ``row``, with its ``size``, its source's plan and the words ``extra`` to whole repetitions."""
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own_source"), word_count().alias("size"),
                       _place(seed).alias("place"))
    plan = F.broadcast(plan) if is_small(plan) else plan
    taken = (F.col("place") < F.col("cut")) | ((F.col("place") == F.col("cut")) & F.col("cut_taken"))
    extra = F.when(taken, F.col("size")).otherwise(F.lit(0))
    return (rows.join(plan, F.col("own_source").eqNullSafe(F.col("source")))
            .withColumn("extra", extra.cast("long")))


def mix_sizes(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes of the row, repeats included.
    A null or wordless text has size 0 and gives nothing.  The same seed takes
    the same words again, however the table is partitioned.
    """
    return _planned(docs, plan_mix(docs, seed, **how), seed).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def mix(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as planned, with their own columns.

    Texts come whole.  Wordless ones are left out.
    """
    planned = _planned(docs, plan_mix(docs, seed, **how), seed).where("size > 0")
    times = F.col("rounds").cast("int") + (F.col("extra") > 0).cast("int")
    return planned.select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
