"""Vectors compressed to short codes, with exact integer codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  Components become whole numbers first,
so sums, distances and ties are exact and don't depend on the order of the rows.

The nearest entry is found by LAESA.  The distances between every part and a few
fixed pivots are computed once.  In each round the distances between the pivots and
the entries are new, and their differences to a part's own distances bound how near
an entry can be.  Entries are tried from the lowest bound on, until no bound is left
below the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadcluster.llm.rows import is_small

SCALE = 256   # a component x becomes floor(SCALE * x)
PARTS = 16
ENTRIES = 64  # of each codebook; 256 at most
ROUNDS = 2
PIVOTS = 4    # of each part position
ROWS = 4096   # coded together

_FAR = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``, the components as whole numbers.

    Vectors that are null, hold null or non-finite components, or can't be cut
    into ``parts`` equal parts are left out.  A component of 2**23 or more in
    size fails the job.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("embedding").cast("array<double>")
    return (vectors.where(F.forall(values, finite) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
            .select("vec_id", "label", F.transform(values, lambda x: F.floor(x * SCALE).cast("int")).alias("whole")))


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries (position, entry, component) that lie far apart, up to ``count`` for each position."""
    chosen = []
    for own in entries:
        picked = [0]
        while len(picked) < min(count, len(own)):
            picked.append(int(((own[:, None] - own[picked]) ** 2).sum(2).min(1).argmax()))
        chosen.append(own[picked])
    return np.array(chosen)


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((some[:, None] - others) ** 2).sum(2)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of the ``parts`` of one position, and the squared distance.

    Ties go to the lower index.  ``to_pivots`` holds the distances between parts and ``pivots``.
    """
    between = _distances(pivots, entries)
    bounds = np.zeros((len(parts), len(entries)), np.float32)
    for own, of_entries in zip(to_pivots.T, between):
        np.maximum(bounds, np.abs(own[:, None] - of_entries), out=bounds)
    bounds -= 1e-6 * (to_pivots.max(initial=0) + between.max(initial=0))  # what rounding can add
    codes, best = np.zeros(len(parts), int), np.full(len(parts), _FAR)
    open_rows = np.arange(len(parts))
    while len(open_rows):
        entry = bounds[open_rows].argmin(1)
        bound = np.maximum(bounds[open_rows, entry], 0).astype(float)
        near = bound ** 2 <= best[open_rows]
        open_rows, entry = open_rows[near], entry[near]
        exact = ((parts[open_rows] - entries[entry]) ** 2).sum(1)
        held = best[open_rows]
        better = (exact < held) | ((exact == held) & (entry < codes[open_rows]))
        codes[open_rows[better]], best[open_rows[better]] = entry[better], exact[better]
        bounds[open_rows, entry] = np.inf
    return codes, best


def _read(batches: Iterator[pa.RecordBatch], positions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded length with their vectors as (row, position, component)."""
    for batch in batches:
        for row in range(0, len(batch), ROWS):
            part = batch.slice(row, ROWS)
            yield part, part["whole"].flatten().to_numpy().astype(np.int64).reshape(len(part), positions, -1)


def _coded(batch: pa.RecordBatch, whole: np.ndarray, pivots: np.ndarray,
           codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a batch (row, position), and each row's summed squared distances."""
    to_pivots = batch["to_pivots"].flatten().to_numpy().reshape(len(batch), len(pivots), -1)
    found = [nearest_entries(whole[:, p], to_pivots[:, p], pivots[p], codebooks[p]) for p in range(len(pivots))]
    return np.column_stack([codes for codes, _ in found]), sum(far for _, far in found)


def measure_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``to_pivots``, the distances between all parts and their position's pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _read(batches, len(pivots)):
            found = np.stack([_distances(whole[:, p], pivots[p]) for p in range(len(pivots))], 1).reshape(len(batch), -1)
            ends = pa.array(np.arange(len(batch) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                             [*batch.schema.names, "to_pivots"])

    return vectors.mapInArrow(run, vectors.withColumn("to_pivots", F.array().cast("array<float>")).schema)


def move_entries(measured: DataFrame, pivots: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the mean of its parts, rounded down.

    Each task sends one sum for each entry, so the size of the result doesn't
    depend on the number of vectors.
    """
    positions, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((positions, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch, whole in _read(batches, positions):
            codes, _ = _coded(batch, whole, pivots, codebooks)
            for p in range(positions):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(sums[p], codes[:, p], whole[:, p])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array([*sums.reshape(-1, width)[used]], pa.list_(pa.int64()))],
            ["entry", "parts", "sums"])

    totals = measured.select("whole", "to_pivots").mapInArrow(run, "entry long, parts long, sums array<long>")
    moved = codebooks.reshape(-1, width).copy()
    for row in totals.groupBy("entry").agg(F.sum("parts"), *[F.sum(F.col("sums")[n]) for n in range(width)]).collect():
        moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for all ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Codebooks (position, entry, component) start as the parts of the vectors with
    the smallest ids; fewer vectors give fewer entries.  Columns: ``vec_id``,
    ``label``, ``code`` (two hex digits for each part) and ``error``, the squared
    distance to the decoded vector on the whole-number scale.  Vectors of another
    length than the first one are left out, beside those that :func:`whole_vectors` drops.
    """
    whole = whole_vectors(vectors, parts)
    start = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    width = len(start[0][0]) if start else parts
    start = [r[0] for r in start if len(r[0]) == width]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)
    pivots = choose_pivots(codebooks) if start else codebooks
    measured = measure_pivots(whole.where(F.size("whole") == width), pivots).checkpoint()
    for _ in range(rounds if start else 0):
        codebooks = move_entries(measured, pivots, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _read(batches, parts):
            codes, errors = _coded(batch, whole, pivots, codebooks)
            digits = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(digits), pa.array(errors)],
                                             ["vec_id", "label", "code", "error"])

    schema = measured.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return measured.mapInArrow(run, schema), codebooks


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with ``embedding``, the vector that ``code`` stands for, back on its own scale."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(bytes.fromhex(c), np.uint8) for c in batch["code"].to_pylist()]
            vectors = [(codebooks[np.arange(len(c)), c].ravel() + 0.5) / SCALE for c in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors, pa.list_(pa.float64()))],
                                             [*batch.schema.names, "embedding"])

    return codes.mapInArrow(run, codes.withColumn("embedding", F.array().cast("array<double>")).schema)


def add_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors summed over all vectors of the same label (null: one label)."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    totals = F.broadcast(totals) if is_small(totals) else totals
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
