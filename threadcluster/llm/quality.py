"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from features of itself and of the lines
beside it, and the labels of consecutive lines depend on each other.  The
forward-backward pass gives each line's probability of being good; a document's
score is their mean, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadcluster.llm.probability import logistic_line
from threadcluster.llm.rows import text_key

TRAINING_DOCS = 4000   # at most so many labelled documents are learned from, each with all its lines
THRESHOLD = 0.3
STEPS = 300

# Byte classes: other, lower case, upper case, digit, space, sentence punctuation, part of a longer character.
_CLASS = np.zeros(256, np.uint8)
for _number, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r", b".,;:!?'\"-()", range(128, 256))):
    _CLASS[list(_bytes)] = _number + 1
_CLASSES = 7


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, each line's length in bytes, and the number of lines of each text."""
    lines = [line.encode() for text in texts for line in text.split("\n")]
    counts = np.array([text.count("\n") + 1 for text in texts], np.int64)
    lengths = np.array([len(line) for line in lines], np.int64)
    classes = _CLASS[np.frombuffer(b"".join(lines), np.uint8)]
    cells = np.repeat(np.arange(len(lines)) * _CLASSES, lengths) + classes
    shares = np.bincount(cells, minlength=len(lines) * _CLASSES).reshape(-1, _CLASSES) / np.maximum(lengths, 1)[:, None]
    words = np.array([(len(w), len(set(w))) for w in map(bytes.split, lines)], float).reshape(-1, 2)
    variety = words[:, 1] / np.maximum(words[:, 0], 1)
    own = np.column_stack([
        np.log1p(lengths) / 5, np.log1p(words[:, 0]) / 4, words[:, 0] == 1, shares, shares[:, 0] > 0.05, shares[:, 2] > 0.3,
        variety, variety < 0.5, lengths / np.maximum(words[:, 0], 1) / 10, lengths == 0])
    ends = np.cumsum(counts)
    before = np.vstack([np.zeros((1, own.shape[1])), own[:-1]])[:len(own)]
    after = np.vstack([own[1:], np.zeros((1, own.shape[1]))])[:len(own)]
    before[ends - counts], after[ends - 1] = 0, 0
    return np.column_stack([np.ones(len(own)), own, before, after]), lengths, counts


@dataclass
class LineField:
    """The field's weights: per feature for the label good, and the label transitions."""

    weights: np.ndarray       # feature
    transitions: np.ndarray   # label, next label; 0 bad, 1 good
    slope: float = 1.0        # of the probability over the log odds of the mean
    offset: float = 0.0

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probabilities (bad, good), and the summed probabilities of the transitions."""
        score = np.clip(features @ self.weights, -30, 30)
        emit = np.column_stack([1 / (1 + np.exp(score)), 1 / (1 + np.exp(-score))])
        move = np.exp(self.transitions)
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        forward = emit.copy()
        scaled = lambda x: x / x.sum(1, keepdims=True)
        for step, n in enumerate(active):
            at = first[:n] + step
            forward[at] = scaled(emit[at] if step == 0 else (forward[at - 1] @ move) * emit[at])
        backward = np.ones_like(emit)
        pairs = np.zeros((2, 2))
        for step in range(len(active) - 1, 0, -1):
            at = first[:active[step]] + step
            onward = emit[at] * backward[at]
            joint = forward[at - 1][:, :, None] * move * onward[:, None]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            backward[at - 1] = scaled(onward @ move.T)
        return scaled(forward * backward), pairs

    def scores(self, texts: list[str]) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.log_odds(*line_features(texts)) + self.offset, -30, 30)))

    def log_odds(self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log odds of each text's length-weighted mean over its lines."""
        good = self.marginals(features, counts)[0][:, 1]
        starts = np.cumsum(counts) - counts
        weight = lengths + 1.0  # an empty line counts a little, so that an empty text has a score too
        mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))


def fit_field(features: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int = STEPS) -> LineField:
    """Maximum likelihood by gradient steps with momentum; ``good`` (0 or 1) holds per text for all its lines."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    labels = np.repeat(good, counts)
    inner = np.maximum(counts - 1, 0)
    true_pairs = np.diag([inner[good == 0].sum(), inner[good == 1].sum()]).astype(float)
    slopes = [np.zeros_like(field.weights), np.zeros((2, 2))]
    squares = [np.zeros_like(field.weights), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        likely, pairs = field.marginals(features, counts)
        gradients = (features.T @ (labels - likely[:, 1]) / len(labels) - 1e-4 * field.weights,
                     (true_pairs - pairs) / len(labels) - 1e-2 * field.transitions)
        for value, gradient, slope, square in zip((field.weights, field.transitions), gradients, slopes, squares):
            slope += 0.1 * (gradient - slope)
            square += 0.01 * (gradient ** 2 - square)
            value += 0.05 * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return field


def learn_field(docs: DataFrame, labels: DataFrame, learn_from: Column, seed: int = 0) -> LineField:
    """A field learned from labelled documents (``doc_id``, ``quality``) where ``learn_from`` holds.

    A document's label stands for each of its lines.  Without any labelled
    document every line is as likely good as bad.
    """
    chosen = (labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(TRAINING_DOCS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                features, lengths, counts = line_features([t or "" for t in batch["text"].to_pylist()])
                parts = np.split(np.column_stack([lengths, features]).astype("<f4"), np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["quality"], pa.array([p.tobytes() for p in parts], pa.binary())], ["quality", "features"])

    rows = texts.mapInArrow(run, "quality int, features binary").toPandas()
    width = line_features([""])[0].shape[1]
    parts = [np.frombuffer(f, "<f4").reshape(-1, width + 1) for f in rows["features"]]
    if not parts:
        return LineField(np.zeros(width), np.zeros((2, 2)))
    lines, counts, good = np.concatenate(parts).astype(float), np.array([len(p) for p in parts]), rows["quality"].to_numpy()
    field = fit_field(lines[:, 1:], counts, good)
    field.slope, field.offset = logistic_line(field.log_odds(lines[:, 1:], lines[:, 0], counts), good, np.ones(len(good)))
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` of every row; a null text is scored as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [field.scores([t or "" for t in batch["text"][s:s + 256].to_pylist()])
                      for s in range(0, len(batch), 256)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(np.concatenate([np.zeros(0), *scores]))],
                ["doc_id", "text_key", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, score double")


def drop_bad_documents(docs: DataFrame, field: LineField, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with a score of ``threshold`` or more, all columns as they were."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part["own_text"].to_pylist()]
                yield part.select(["row"]).filter(pa.array(field.scores(texts) >= threshold))

    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("own_text"))
    return rows.mapInArrow(run, rows.select("row").schema).select("row.*")
