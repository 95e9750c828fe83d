"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds the
vectors of its letters, each permuted by its position; a text's vector bundles
those of its n-grams.  A language's prototype bundles the texts known to be in
it, and a text is assigned to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WIDTH = 1024
SAMPLE_PER_LANGUAGE = 500  # prototypes are learned from so many texts of a language at most
UNKNOWN = "und"
# Letters below this code point have vectors of their own; those above share 256.
_OWN = 768
_SYMBOLS = _OWN + 256


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Code point to symbol; 0 stands for everything that is not a letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, np.where(points < _OWN, points, _OWN + points % 256), 0).astype(np.uint16)


@lru_cache(maxsize=4)
def _letter_vectors(width: int) -> np.ndarray:
    """Per position in the n-gram: the symbols' vectors, permuted once for each step to the left."""
    plain = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (_SYMBOLS, width))
    return np.stack([np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain])


def text_vectors(texts: list[str], width: int = WIDTH) -> np.ndarray:
    """The bundled trigram vector of each text; zero for a text without letters.

    A run of other characters counts as one gap between words.
    """
    out = np.zeros((len(texts), width), np.float32)
    low = ["\n" + t.lower() + "\n" for t in texts]
    symbols = _symbol_table()[np.frombuffer("".join(low).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(low)), [len(t) for t in low])
    keep = (symbols > 0) | (np.append(symbols[1:] > 0, False)) | (owner != np.append(owner[1:], -1))
    symbols, owner = symbols[keep], owner[keep]
    present = np.flatnonzero(np.bincount(symbols, minlength=_SYMBOLS))
    small = np.zeros(_SYMBOLS, np.int64)
    small[present] = np.arange(len(present))
    compact = small[symbols]
    inside = (owner[2:] == owner[:-2]) & (symbols[1:-1] > 0)
    grams = ((compact[:-2] * len(present) + compact[1:-1]) * len(present) + compact[2:])[inside]
    distinct, which = np.unique(grams, return_inverse=True)
    first, second, third = _letter_vectors(width)
    n = len(present)
    for start in range(0, len(distinct), 4096):  # bounds the two matrices
        part = distinct[start:start + 4096]
        mine = (which >= start) & (which < start + 4096)
        counts = np.bincount(owner[2:][inside][mine] * len(part) + which[mine] - start,
                             minlength=len(texts) * len(part)).reshape(len(texts), -1)
        bound = first[present[part // (n * n)]] * second[present[part // n % n]] * third[present[part % n]]
        out += counts.astype(np.float32) @ bound
    return out


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_prototypes(docs: DataFrame, learn_from: Column, seed: int = 0) -> tuple[list[str], np.ndarray]:
    """The languages and a prototype for each, from texts with a ``lang`` where ``learn_from`` holds."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    chosen = (docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= SAMPLE_PER_LANGUAGE).select("doc_id", F.col("lang").alias("known")))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("known", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch["known"].to_pylist(), object)
            vectors = np.concatenate([np.zeros((0, WIDTH), np.float32)] + [
                _scaled(text_vectors([t or "" for t in batch["text"][s:s + 64].to_pylist()]))
                for s in range(0, len(batch), 64)])
            names = sorted(set(known.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()),
                 pa.array([vectors[known == x].sum(0).astype("<f4").tobytes() for x in names], pa.binary())],
                ["lang", "bundle"])

    sums: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(bundle, "lang string, bundle binary").toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.frombuffer(row["bundle"], "<f4")
    names = sorted(sums)
    return names, _scaled(np.array([sums[x] for x in names], np.float32).reshape(-1, WIDTH))


def identify(docs: DataFrame, names: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every row.

    ``und`` with score 0 where the text is null or has no letter, and everywhere
    if no language was learned.  Of languages that fit equally the first by name wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                vectors = text_vectors([t or "" for t in part["text"].to_pylist()])
                if names:
                    cosines = _scaled(vectors) @ prototypes.T
                    best = cosines.argmax(1)
                    score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
                    found = [names[b] if v else UNKNOWN for b, v in zip(best, vectors.any(1))]
                else:
                    score, found = np.zeros(len(vectors)), [UNKNOWN] * len(vectors)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found, pa.string()), pa.array(score.astype(float))],
                    ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
