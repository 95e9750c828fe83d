"""Integer k-means (Lloyd's algorithm) on DataFrames.

Distances are exact squared distances on 64-bit integers, ties go to the
lowest cluster id, means are 64-bit sums divided with truncation toward zero,
and an empty cluster keeps its centroid.  A fit stops once the summed squared
shift of a step is below ``eta`` or the iteration cap is reached; one step
always runs.

Each step is one Spark job over the weighted points ``(x, y, w)``: a narrow
projection assigns every point (centroids travel as literals in the plan),
partial aggregation sums per cluster on the map side, and at most k rows
reach the driver.  The driver loop only carries those k centroids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from threadcluster import schemas
from threadcluster.functions.integers import tdiv
from threadcluster.operators.nearest import NearestCentroids, nearest_lookup

Centroid = tuple[int, int, int]  # (cluster_id, cx, cy)

# Up to this many centroids the argmin is one flat array expression, which
# code generation compiles; above it a lookup by intervals takes about the same
# time per point for any k.
MAX_FLAT_CENTROIDS = 256


def collect_centroids(centroids: DataFrame) -> list[Centroid]:
    """Centroids ``(cluster_id, cx, cy)`` in id order; copies of an id count once."""
    rows = centroids.select("cluster_id", "cx", "cy").distinct().orderBy("cluster_id").collect()
    out: dict[int, Centroid] = {}
    for r in rows:
        cid = int(r["cluster_id"])
        if cid in out:
            raise ValueError(f"cluster_id {cid} has two different centroids")
        out[cid] = (cid, int(r["cx"]), int(r["cy"]))
    if not out:
        raise ValueError("no centroids")
    return [out[c] for c in sorted(out)]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _distance_sql(x: str, y: str, cx: int, cy: int) -> str:
    dx = f"({x} - {int(cx)}L)"
    dy = f"({y} - {int(cy)}L)"
    return f"{dx} * {dx} + {dy} * {dy}"


def nearest_sql(centroids: Sequence[Centroid], x: str = "x", y: str = "y") -> tuple[str, str] | None:
    """SQL text of ``(cluster_id, dist)`` for up to :data:`MAX_FLAT_CENTROIDS`.

    The distances form one flat array; ``array_position`` of its minimum is
    the first minimum, i.e. the lowest cluster id.  None above the limit.
    """
    cents = sorted(centroids)
    if len(cents) > MAX_FLAT_CENTROIDS:
        return None
    ids = [c[0] for c in cents]
    qx, qy = f"CAST({_quoted(x)} AS BIGINT)", f"CAST({_quoted(y)} AS BIGINT)"
    dists = "array(" + ", ".join(_distance_sql(qx, qy, c[1], c[2]) for c in cents) + ")"
    pos = f"array_position({dists}, array_min({dists}))"
    if ids == list(range(len(ids))):
        cid = f"CAST({pos} - 1 AS INT)"
    else:
        cid = f"element_at(array({', '.join(map(str, ids))}), CAST({pos} AS INT))"
    return cid, f"array_min({dists})"


def nearest(centroids: Sequence[Centroid], x: str = "x", y: str = "y") -> tuple[Column, Column]:
    """``(cluster_id, dist)`` of the nearest centroid; ties to the lowest id.

    Up to :data:`MAX_FLAT_CENTROIDS` the distances form one flat array written
    as a single SQL string, so building the expression costs one call into the
    JVM however many centroids there are (the fit builds a new one per step).
    ``array_position`` finds the first minimum, i.e. the lowest cluster id.
    """
    flat = nearest_sql(centroids, x, y)
    if flat is not None:
        return F.expr(flat[0]), F.expr(flat[1])
    found = nearest_lookup(centroids)(F.col(x).cast("bigint"), F.col(y).cast("bigint"))
    return found["cluster_id"], found["dist"]


def assign_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Every point with ``cluster_id`` and ``dist``; a narrow projection."""
    cluster, dist = nearest(centroids)
    return points.select("*", cluster.cast("int").alias("cluster_id"), dist.cast("bigint").alias("dist"))


def cluster_sums(weighted: DataFrame, centroids: Sequence[Centroid], weight: str = "w") -> DataFrame:
    """Per non-empty cluster: ``cluster_id, n, sx, sy`` (weighted 64-bit sums)."""
    cluster, _ = nearest(centroids)
    w = F.col(weight).cast("bigint")
    assigned = weighted.select(cluster.cast("int").alias("cluster_id"), F.col("x"), F.col("y"), w.alias("_w"))
    return assigned.groupBy("cluster_id").agg(
        F.sum("_w").alias("n"), F.sum(F.col("x") * F.col("_w")).alias("sx"),
        F.sum(F.col("y") * F.col("_w")).alias("sy"))


def cluster_means(weighted: DataFrame, centroids: Sequence[Centroid], weight: str = "w") -> DataFrame:
    """Per non-empty cluster: ``cluster_id, n, mx, my`` with truncated means."""
    sums = cluster_sums(weighted, centroids, weight)
    return sums.select("cluster_id", "n", tdiv(F.col("sx"), F.col("n")).alias("mx"),
                       tdiv(F.col("sy"), F.col("n")).alias("my"))


def kmeans_step(weighted: DataFrame, centroids: Sequence[Centroid], weight: str = "w") -> DataFrame:
    """One Lloyd step: one row per centroid, ``cluster_id, n, cx, cy``.

    Empty clusters keep their centroid with ``n = 0``.  The centroid table
    has k rows, so it is broadcast into the merge.
    """
    spark = weighted.sparkSession
    old = centroids_frame(spark, centroids)
    means = cluster_means(weighted, centroids, weight)
    merged = old.join(F.broadcast(means), "cluster_id", "left")
    return merged.select(
        "cluster_id", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
        F.coalesce(F.col("mx"), F.col("cx")).alias("cx"), F.coalesce(F.col("my"), F.col("cy")).alias("cy"),
    ).orderBy("cluster_id")


def centroids_frame(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    return spark.createDataFrame([tuple(c) for c in sorted(centroids)], schemas.CENTROIDS)


@dataclass
class Step:
    iteration: int
    old: list[Centroid]
    new: list[Centroid]
    shifts: list[int]

    @classmethod
    def of(cls, iteration: int, old: list[Centroid], sums: dict[int, tuple[int, int, int]]) -> Step:
        """The step to the means of ``{cluster_id: (n, sum x, sum y)}``; an empty cluster stays."""
        new = [(cid, _tdiv(sums[cid][1], sums[cid][0]), _tdiv(sums[cid][2], sums[cid][0]))
               if cid in sums else (cid, cx, cy) for cid, cx, cy in old]
        return cls(iteration, old, new, [(n[1] - o[1]) ** 2 + (n[2] - o[2]) ** 2 for o, n in zip(old, new)])

    @property
    def total_shift(self) -> int:
        return sum(self.shifts)


@dataclass
class KMeansFit:
    """Result of a fit: final centroids and the history of its steps."""

    centroids: list[Centroid]
    steps: list[Step] = field(default_factory=list)
    eta: float = 20.0

    @property
    def last_iteration(self) -> int:
        return self.steps[-1].iteration

    @property
    def final_total_shift(self) -> int:
        return self.steps[-1].total_shift

    @property
    def converged(self) -> bool:
        return self.final_total_shift < self.eta

    def centroids_frame(self, spark: SparkSession) -> DataFrame:
        return centroids_frame(spark, self.centroids)

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        """One row per (iteration, cluster): old and new centroid and shifts."""
        rows = []
        for s in self.steps:
            total = s.total_shift
            for (cid, ox, oy), (_, nx, ny), sh in zip(s.old, s.new, s.shifts):
                rows.append((s.iteration, cid, ox, oy, nx, ny, sh, total, total < self.eta))
        return spark.createDataFrame(rows, schemas.TRACE)

    def summary_frame(self, spark: SparkSession) -> DataFrame:
        row = (len(self.centroids), len(self.steps), self.last_iteration, self.final_total_shift, self.converged)
        return spark.createDataFrame(
            [row], "k int, steps int, last_iteration int, final_total_shift bigint, converged boolean")


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with weight ``w``; steps on it equal steps on all rows."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


# Distinct points per partition of the cached table a fit loops over.
WEIGHTED_ROWS_PER_PARTITION = 250_000


def cached_weights(points: DataFrame) -> DataFrame:
    """:func:`weighted_points`, checkpointed, packed into few partitions and cached.

    The checkpoint writes the table to the shared checkpoint folder and cuts
    its lineage, so the cache survives the caller unpersisting ``points``
    (Spark drops caches built on an unpersisted one) and a lost executor
    re-reads the checkpoint instead of rescanning the input.  The distinct
    points are bounded by the labels times the score range, whatever the
    number of questions, so each step of a fit runs a handful of tasks sized
    by that table instead of the shuffle's partition count.
    """
    weighted = weighted_points(points).checkpoint(eager=True)
    rows = weighted.count()
    packed = cached(weighted.coalesce(max(1, -(-rows // WEIGHTED_ROWS_PER_PARTITION))))
    packed.count()
    return packed


def _step_sums(weighted: DataFrame, view: str | None, centroids: Sequence[Centroid],
               weight: str) -> dict[int, tuple[int, int, int]]:
    """``{cluster_id: (n, sum x, sum y)}`` of one assignment, at most k rows.

    With a temp view of the weighted points the whole step is one SQL
    statement, parsed and analysed once; otherwise the DataFrame form.
    """
    flat = nearest_sql(centroids) if view is not None else None
    if flat is not None:
        w = f"CAST({_quoted(weight)} AS BIGINT)"
        rows = weighted.sparkSession.sql(
            f"SELECT cluster_id, sum(_w) AS n, sum(x * _w) AS sx, sum(y * _w) AS sy "
            f"FROM (SELECT {flat[0]} AS cluster_id, x, y, {w} AS _w FROM {view}) GROUP BY cluster_id").collect()
    else:
        rows = cluster_sums(weighted, centroids, weight).collect()
    return {int(r["cluster_id"]): (int(r["n"]), int(r["sx"]), int(r["sy"])) for r in rows}


def _tdiv(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def fit(
    weighted: DataFrame,
    seeds: Sequence[Centroid],
    eta: float = 20.0,
    max_iter: int = 120,
    start_iter: int = 1,
    on_step: Callable[[int, list[Centroid], int], None] | None = None,
    weight: str = "w",
) -> KMeansFit:
    """Run Lloyd steps from ``seeds`` until the shift is below ``eta`` or the cap.

    ``weighted`` should be cached by the caller.  ``on_step(i, centroids,
    total_shift)`` runs after every step, for example to save state for a
    resume.
    """
    means = sorted(seeds)
    i = start_iter
    steps: list[Step] = []
    view = f"kmeans_points_{uuid.uuid4().hex}"
    weighted.createOrReplaceTempView(view)
    try:
        while True:
            steps.append(Step.of(i, means, _step_sums(weighted, view, means, weight)))
            means = steps[-1].new
            if on_step is not None:
                on_step(i, means, steps[-1].total_shift)
            if steps[-1].total_shift < eta or i >= max_iter:
                break
            i += 1
    finally:
        weighted.sparkSession.catalog.dropTempView(view)
    return KMeansFit(means, steps, eta)


def sums_together(weighted: DataFrame, fits: dict[int, list[Centroid]]) -> dict[int, dict[int, tuple[int, ...]]]:
    """For each of several fits ``{cluster_id: (n, sum x, sum y, sum of squared distances)}``, in one scan.

    ``weighted`` has the columns ``x, y, w``.  A task sends one row for each
    cluster that it has points of.
    """
    tables = {k: NearestCentroids(centroids) for k, centroids in fits.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((4, len(t.ids)), np.int64) for k, t in tables.items()}
        for batch in batches:
            x, y, w = (batch[c].to_numpy() for c in ("x", "y", "w"))
            for k, table in tables.items():
                place, dist = table.find(x, y)
                for total, values in zip(sums[k], (w, x * w, y * w, dist * w)):
                    np.add.at(total, place, values)
        for k, table in tables.items():
            used = np.flatnonzero(sums[k][0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), k)), pa.array(table.ids[used]), *map(pa.array, sums[k][:, used])],
                ["k", "cluster_id", "n", "sx", "sy", "dist"])

    columns = [F.col(c).cast("bigint").alias(c) for c in ("x", "y", "w")]
    parts = weighted.select(*columns).mapInArrow(
        run, "k long, cluster_id long, n long, sx long, sy long, dist long")
    found: dict[int, dict[int, tuple[int, ...]]] = {k: {} for k in fits}
    for r in parts.groupBy("k", "cluster_id").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "dist")]).collect():
        found[r["k"]][r["cluster_id"]] = tuple(r[2:])
    return found


def fit_together(weighted: DataFrame, seeds: dict[int, list[Centroid]], eta: float = 20.0,
                 max_iter: int = 120) -> dict[int, KMeansFit]:
    """:func:`fit` from several sets of seeds; each Spark job makes one step for every fit that still runs."""
    fits = {k: KMeansFit(sorted(own), eta=eta) for k, own in seeds.items()}
    running = {k: f.centroids for k, f in fits.items()}
    iteration = 1
    while running:
        for k, sums in sums_together(weighted, running).items():
            fits[k].steps.append(Step.of(iteration, running[k], sums))
            fits[k].centroids = fits[k].steps[-1].new
        running = {k: fits[k].centroids for k in running if not fits[k].converged and iteration < max_iter}
        iteration += 1
    return fits


def cached(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory (spilling to disk) for the loop; lost blocks are
    recomputed from its short lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
