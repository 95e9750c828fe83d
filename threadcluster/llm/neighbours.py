"""Approximate nearest neighbours by cosine, over shifted space-filling curves.

Vectors are projected to a few dimensions at random, shifted at random and put
in the order of a Hilbert curve; this is done for several projections.  Near
vectors are likely to lie close to each other on at least one of the curves.
Each curve is cut into ranges; a query meets the vectors of its own range and of
the two beside it, and the best of all curves are merged.  Scores come from the
original vectors, in double precision.

How wide a range must be depends on the vectors, so it is measured: a sample of
queries is compared with all vectors, and the ranges become just wide enough
for the wanted recall on it.  Copies of a vector are always found together, so
they are left out of that measure.  A query whose ranges hold too few vectors is
compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CURVES = 24
DIMENSIONS = 10
BITS = 6
SAMPLE_VECTORS = 10_000  # the index is fitted on so many vectors at most
SAMPLE_QUERIES = 200     # the width of a range is measured on so many queries at most
RECALL = 0.95
BLOCK_QUERIES = 500      # so many queries at a time are compared with all vectors
SLOT_VECTORS = 50_000    # ranges with more vectors are split over several tasks


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of integer coordinates on a Hilbert curve.

    Skilling's method: undo the curve's reflections and exchanges from the
    highest bit down, Gray-decode, and interleave the bits.
    """
    x = cells.astype(np.uint32)
    count = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for i in range(count):
            up = (x[:, i] >> np.uint32(bit)) & 1 == 1
            swap = np.where(up, 0, (x[:, 0] ^ x[:, i]) & low).astype(np.uint32)
            x[:, 0] ^= np.where(up, low, swap)
            x[:, i] ^= swap
    for i in range(1, count):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, -1] >> np.uint32(bit)) & 1 == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip[:, None]
    keys = np.zeros(len(x), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(count):
            keys = keys << np.uint64(1) | (x[:, i] >> np.uint32(bit) & 1).astype(np.uint64)
    return keys


@dataclass
class CurveIndex:
    """Projections, shifts and the keys of the sample on each curve."""

    projections: np.ndarray   # curve, component, dimension
    shifts: np.ndarray        # curve, dimension
    quantiles: np.ndarray     # curve, dimension, 257 steps
    keys: list[np.ndarray]    # per curve, ascending

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int = CURVES, seed: int = 0) -> CurveIndex:
        rng = np.random.default_rng(seed)
        dims = min(DIMENSIONS, sample.shape[1])
        projections = np.stack([np.linalg.qr(rng.normal(size=(sample.shape[1], dims)))[0] for _ in range(curves)])
        quantiles = np.stack([np.quantile(sample @ p, np.linspace(0, 1, 257), axis=0).T for p in projections])
        index = cls(projections, rng.random((curves, dims)) / 2, quantiles, [])
        index.keys = [np.sort(index._keys(sample, c)) for c in range(curves)]
        return index

    def _keys(self, unit: np.ndarray, curve: int) -> np.ndarray:
        shown = unit @ self.projections[curve]
        even = np.stack([np.interp(shown[:, d], q, np.linspace(0, 1, len(q)))
                         for d, q in enumerate(self.quantiles[curve])], axis=1)
        return hilbert_keys(((even / 2 + self.shifts[curve]) * (1 << BITS)).astype(np.uint32), BITS)

    def places(self, unit: np.ndarray) -> np.ndarray:
        """Per curve and vector: the share of vectors that come before it."""
        return np.stack([np.searchsorted(known, self._keys(unit, c)) / len(known)
                         for c, known in enumerate(self.keys)])


def _unit(raw: np.ndarray) -> np.ndarray:
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _matrix(column, width: int) -> np.ndarray:
    """A column of raw little-endian doubles as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, width)


def _best(queries: np.ndarray, query_ids: np.ndarray, raw: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest vectors of each query, ties to the smaller id."""
    out_query, out_id, out_score = [], [], []
    norms, query_norms = np.sqrt((raw * raw).sum(1)), np.sqrt((queries * queries).sum(1))
    rough = (queries @ raw.T) / query_norms[:, None] / norms
    rough[query_ids[:, None] == ids[None]] = -np.inf
    for q in range(len(queries)):
        row = rough[q]
        limit = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= limit - 1e-9) & (row > -np.inf))
        # Summed row by row, so that equal vectors have equal scores in every task.
        score = (raw[near] * queries[q]).sum(1) / (norms[near] * query_norms[q])
        order = np.lexsort((ids[near], -score))[:k]
        out_query += [query_ids[q]] * len(order)
        out_id += ids[near][order].tolist()
        out_score += score[order].tolist()
    return pa.RecordBatch.from_arrays([pa.array(out_query, pa.int64()), pa.array(out_id, pa.int64()),
                                       pa.array(out_score, pa.float64())], ["query_id", "vec_id", "score"])


_FOUND = "query_id long, vec_id long, score double"


def _merge(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def usable_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and the vector as raw doubles, with the number of components.

    Left out are rows without id, and vectors that are null, zero or hold a null
    or non-finite component.  Shorter vectors are filled up with zeros.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite)
            .where(F.exists("vector", lambda v: v != 0)))
    width = good.agg(F.max(F.size("vector"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.pad(v.values.to_numpy(), (0, width - len(v.values))).astype("<f8").tobytes()
                    for v in batch["vector"]]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(rows, pa.binary())], ["vec_id", "raw"])

    return good.mapInArrow(run, "vec_id long, raw binary"), width


def compare_with_all(queries: np.ndarray, query_ids: np.ndarray, vectors: DataFrame, k: int) -> DataFrame:
    """The exact ``k`` nearest of a few queries, in one pass over all vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _best(queries, query_ids, _matrix(batch["raw"], queries.shape[1]), batch["vec_id"].to_numpy(), k)

    return _merge(vectors.mapInArrow(run, _FOUND), k)


def _width(index: CurveIndex, vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int,
           recall: float) -> float:
    """The distance on the closest curve within which the wanted share of queries has that share of its neighbours."""
    true = compare_with_all(queries, query_ids, vectors, k).join(vectors, "vec_id").select("query_id", "raw").toPandas()
    if true.empty:
        return 1.0
    position = {q: n for n, q in enumerate(query_ids.tolist())}
    of_query = index.places(_unit(queries))[:, [position[q] for q in true["query_id"]]]
    apart = np.abs(index.places(_unit(_matrix(pa.array(true["raw"]), queries.shape[1]))) - of_query).min(0)
    return float(true.assign(apart=apart).groupby("query_id")["apart"].quantile(recall).quantile(recall))


def nearest(table: DataFrame, is_query, k: int = 5, curves: int = CURVES, recall: float = RECALL,
            seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``.  A query is not its own neighbour.  Vectors that
    :func:`usable_vectors` leaves out take no part.  With fewer than ``k``
    other vectors all are returned; an empty table gives an empty result.
    """
    vectors, width = usable_vectors(table)
    # No query needs more than k other copies of one vector, those with the smallest ids.
    copies = Window.partitionBy("raw").orderBy("vec_id")
    vectors = vectors.distinct().checkpoint()
    numbered = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).checkpoint()
    offered, single = numbered.select("vec_id", "raw"), numbered.where("copy = 1").select("vec_id", "raw")
    sample = single.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    if sample.empty:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0.0).alias("score")).limit(0)
    raw = _matrix(pa.array(sample["raw"]), width)
    index = CurveIndex.fit(_unit(raw), curves, seed)
    reach = _width(index, single, raw[:SAMPLE_QUERIES], sample["vec_id"].to_numpy()[:SAMPLE_QUERIES], k, recall)
    ranges = int(1 / min(1, max(reach, 1 / len(raw))))  # the sample tells no narrower ranges apart
    count = offered.count()
    lanes = int(np.ceil(count / ranges / SLOT_VECTORS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = pa.table(batch.slice(start, 1000))
                at = np.minimum((index.places(_unit(_matrix(part["raw"], width))) * ranges).astype(np.int64), ranges - 1)
                asks, ids = part["asks"].to_numpy(), part["vec_id"].to_numpy()
                lane = ids % lanes
                for curve in range(curves):
                    slots = [(np.flatnonzero(~asks), at[curve][~asks], lane[~asks])]
                    for beside in (-1, 0, 1):
                        near = at[curve] + beside
                        rows = np.flatnonzero(asks & (near >= 0) & (near < ranges))
                        slots += [(rows, near[rows], np.full(len(rows), n)) for n in range(lanes)]
                    rows, cell, n = (np.concatenate(x) for x in zip(*slots))
                    slot = pa.array((cell * curves + curve) * lanes + n)
                    yield from part.take(pa.array(rows)).append_column("slot", slot).to_batches()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot in _runs(batches, "slot"):
            asks = slot["asks"].to_numpy()
            if asks.any() and not asks.all():
                all_raw, ids = _matrix(slot["raw"], width), slot["vec_id"].to_numpy()
                for start in range(0, int(asks.sum()), 256):
                    some = np.flatnonzero(asks)[start:start + 256]
                    yield _best(all_raw[some], ids[some], all_raw[~asks], ids[~asks], k)

    queries = vectors.where(is_query)
    both = (queries.withColumn("asks", F.lit(True))
            .unionByName(offered.withColumn("asks", F.lit(False))))
    placed = both.mapInArrow(place, "vec_id long, raw binary, asks boolean, slot long")
    found = _merge(placed.repartition("slot").sortWithinPartitions("slot").mapInArrow(search, _FOUND), k).checkpoint()
    full = found.where(F.col("rank") == min(k, count - 1)).select("query_id")
    short = queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti").checkpoint()
    return _complete(found, short, offered, width, k) if count > 1 else found


def _complete(found: DataFrame, short: DataFrame, vectors: DataFrame, width: int, k: int) -> DataFrame:
    """``found`` with the exact neighbours of the queries ``short`` in place of theirs."""
    rows, parts = short.toLocalIterator(), []
    while block := [*islice(rows, BLOCK_QUERIES)]:
        asked = np.frombuffer(b"".join(r["raw"] for r in block), "<f8").reshape(-1, width)
        parts.append(compare_with_all(asked, np.array([r["vec_id"] for r in block]), vectors, k).checkpoint())
    if not parts:
        return found
    asked = short.select(F.col("vec_id").alias("short_id"))
    return reduce(DataFrame.unionByName, parts,
                  found.join(asked, F.col("query_id") == F.col("short_id"), "left_anti"))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same key, as one table each."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.table(batch)
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)
