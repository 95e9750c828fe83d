"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("hub")).agg(F.min("other").alias("low")).checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``node``, ``other``) but the roots themselves.

    The root is the smallest node of the component.  Two steps alternate until
    nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours too.  The number of passes grows with the
    logarithm of the longest chain.  Each step is written to the checkpoint
    folder; nothing but a row count and a checksum reaches the driver.
    """
    links = (edges.where("node <> other")
             .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = _smallest_neighbour(both)
        links = (both.join(low, F.col("node") == F.col("hub")).where("other > node")
                 .select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
                 .distinct().checkpoint())
        low = _smallest_neighbour(links)
        lower = (links.join(low, F.col("node") == F.col("hub")).where("other <> low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        links = (lower.unionByName(low.select(F.col("hub").alias("node"), F.col("low").alias("other")))
                 .distinct().checkpoint())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select("node", F.col("other").alias("root"))
        state = found
