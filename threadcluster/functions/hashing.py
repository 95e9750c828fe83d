"""Seeded hash used to rank rows for repeatable sampling."""

from pyspark.sql import Column, functions as F


def seeded_hash(id_col: Column, seed: int) -> Column:
    """Lower-case hex md5 of ``'<seed>:<id>'``.

    Ranking by this value (then by id) draws a sample without replacement
    that does not depend on partitioning or row order.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
