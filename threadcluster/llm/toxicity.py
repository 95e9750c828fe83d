"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are similar if they share subsequences of three letters; letters in
between are allowed and lower a subsequence's weight, so ``id-iot`` stays close
to ``idiot``.  A power of the kernel makes close words count far more than distant
ones.  It is approximated by Nystroem features, a word's similarities to a few
landmark words.  Words learned as toxic count outright, also with marks in them or
broken by a space, so those unlike all landmarks aren't lost.

A word that looks toxic by chance stands alone, while toxic texts hold many.  So a
text is judged by how many of its distinct words look toxic, against the shares of
such words in toxic and in other texts.

Most words are like no toxic landmark at all.  One sum over a word's subsequences
bounds its similarity to all of them, and only words above the bound are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadcluster.llm.probability import logistic_line

TRAINING_DOCS = 3000  # learned from at most so many documents of each label
TOXIC_WORDS = 1000    # at most so many telling words are learned from
CLEAN_WORDS = 10_000  # so many clean words, and again as many hard ones
LANDMARKS = 100       # the most telling words, and as many clean ones
MINING_ROUNDS = 2
DECAY = 0.6
POWER = 4             # of the kernel
LIKE = 0.5            # words less similar than this to all toxic landmarks count as unlike them
TOXIC_FROM = -0.3     # a word counts as toxic above this decision value; disguised insults lie below plain ones
SPAN = 8              # a subsequence stretches over so many characters at most
THRESHOLD = 0.3
CACHED_WORDS = 500_000

_LETTERS = 32
# The squared norm of a word of four different letters and its start.
_SHORT = 3 + 4 * DECAY ** 2 + 3 * DECAY ** 4
_START = "\x01"  # stands before each word, so that its first letters count more than the same ones within
_MARKS = ".,;:!?\"'()"
# Three or more single characters with one space between them are one spelt-out word.
_SPELT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words in a row (0: no letter) and each character's word."""
    raw = np.frombuffer("".join(_START + w for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where((raw >= 97) & (raw <= 122), raw - 96, np.where(raw >= 0xC0, 27 + raw % 4, 0))
    codes[raw == ord(_START)] = _LETTERS - 1
    return codes, np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: the words, their letter triples and the weight of that stretch."""
    codes, owner = _codes(words)
    for last in range(2, SPAN):
        if last >= len(codes):
            break
        inside = np.flatnonzero((owner[last:] == owner[:-last]) & (codes[last:] > 0) & (codes[:-last] > 0))
        outer = codes[inside] * _LETTERS * _LETTERS + codes[inside + last]
        for middle in range(1, last):
            between = codes[inside + middle]
            hit = between > 0
            yield owner[inside[hit]], (outer + between * _LETTERS)[hit], DECAY ** (last - 2)


def word_norms(words: list[str]) -> np.ndarray:
    """The kernel norm of each word, and at least that of a four-letter word.

    A single common triple would else make a two-letter word as similar as a
    long one that agrees throughout.
    """
    squares = np.zeros(len(words))
    found = [*_triples(words)]
    if found:
        keys = np.concatenate([owner * _LETTERS ** 3 + triple for owner, triple, _ in found])
        weights = np.repeat([w for *_, w in found], [len(owner) for owner, *_ in found])
        distinct, which = np.unique(keys, return_inverse=True)
        np.add.at(squares, distinct // _LETTERS ** 3, np.bincount(which, weights) ** 2)
    return np.sqrt(np.maximum(squares, _SHORT))


def similarity_bounds(words: list[str], highest: np.ndarray) -> np.ndarray:
    """No landmark is more similar to a word than this; ``highest`` comes from :meth:`Landmarks.highest`."""
    out, squares = np.zeros(len(words)), np.zeros(len(words))
    for owner, triple, weight in _triples(words):
        out += weight * np.bincount(owner, highest[triple], len(words))
        squares += weight ** 2 * np.bincount(owner, minlength=len(words))
    return out / np.sqrt(np.maximum(squares, _SHORT))


@dataclass
class Landmarks:
    """The weighted triples of some words over their norms, without the many triples that none has."""

    place: np.ndarray   # triple to row of ``values``; beyond the last if no landmark has it
    values: np.ndarray  # triple, landmark

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        values = np.zeros((_LETTERS ** 3, len(words)), np.float32)
        for owner, triple, weight in _triples(words):
            np.add.at(values, (triple, owner), weight)
        used = np.flatnonzero(values.any(1))
        place = np.full(len(values), len(used), np.int32)
        place[used] = np.arange(len(used))
        return cls(place, values[used] / word_norms(words).astype(np.float32))

    def highest(self, first: int) -> np.ndarray:
        """Per triple its largest weight in the ``first`` landmarks."""
        return np.append(self.values[:, :first].max(1, initial=0), 0)[self.place]


def kernel_values(words: list[str], landmarks: Landmarks) -> np.ndarray:
    """The kernel of each word with each landmark."""
    place, used, out = landmarks.place, landmarks.values, []
    for start in range(0, len(words), 1000):
        part = words[start:start + 1000]
        dense = np.zeros(len(part) * (len(used) + 1))
        for owner, triple, weight in _triples(part):
            np.add.at(dense, owner * (len(used) + 1) + place[triple], weight)
        dense = dense.reshape(len(part), -1)[:, :-1].astype(np.float32)
        out.append(dense @ used / word_norms(part)[:, None])
    return np.concatenate(out).astype(float)


def split_words(text: str, heads: Set[str] = frozenset(), whole: Set[str] = frozenset()) -> set[str]:
    """The distinct lower-case words of a text, with spelt-out ones joined, and two in a row that make one of ``whole``."""
    low = text.lower()
    words = low.split()
    joined = [a + b for a, b in pairwise(words) if a in heads and a + b in whole]
    return {*words, *joined, *(m.replace(" ", "") for m in _SPELT.findall(low))}


@dataclass
class ToxicWords:
    """A trained machine, and the scale of its probability."""

    toxic: list[str]          # learned words; the first of them are the first landmarks
    landmarks: Landmarks
    weights: np.ndarray       # landmark
    bias: float
    gain: float = 0.0         # evidence of a word that looks toxic
    loss: float = 0.0         # evidence against, of every word
    slope: float = 1.0
    offset: float = -5.0
    _known: dict[str, bool] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._heads = {w[:n] for w in self.toxic for n in range(1, len(w))}
        self._whole = {*self.toxic}

    def decide(self, words: list[str]) -> np.ndarray:
        """The decision value of each word; the bias for words unlike all toxic landmarks."""
        out = np.full(len(words), self.bias)
        if self.toxic:
            marks = min(len(self.toxic), LANDMARKS)
            near = np.flatnonzero(similarity_bounds(words, self.landmarks.highest(marks)) >= LIKE)
            if len(near):
                values = kernel_values([words[n] for n in near.tolist()], self.landmarks)
                like = values[:, :marks].max(1) >= LIKE
                out[near[like]] += values[like] ** POWER @ self.weights
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Per text, how many of its distinct words look toxic, and how many it has."""
        words = [split_words(t, self._heads, self._whole) for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        new = [w for w in set().union(*words) if w not in self._known]
        learned = [w in self._whole or "".join(filter(str.isalpha, w)) in self._whole for w in new]
        self._known.update(zip(new, ((self.decide(new) > TOXIC_FROM) | np.array(learned, bool)).tolist()))
        return np.array([(sum(map(self._known.__getitem__, w)), len(w)) for w in words], float).reshape(-1, 2)

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """The log of how much likelier toxic texts are to have such counts than others."""
        return counts @ [self.gain, -self.loss]

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(self.count(texts)) + self.offset, -30, 30)))


def fit_machine(toxic: dict[str, float], clean: dict[str, float], steps: int = 1000) -> ToxicWords:
    """A linear machine on Nystroem features, by accelerated gradient steps on the squared hinge loss.

    ``toxic`` and ``clean`` give words and how many texts have them.  Landmarks
    are the first toxic and the last clean words.
    """
    chosen = [*[*toxic][:LANDMARKS], *[*clean][-LANDMARKS:]]
    words = [*toxic, *clean]
    sign = np.repeat(np.float32([1, -1]), [len(toxic), len(clean)])
    weight = np.concatenate([np.sqrt([*d.values()]) / np.sqrt([*d.values()]).sum() for d in (toxic, clean)])
    weight = weight.astype(np.float32)
    landmarks = Landmarks.of(chosen)
    values, vectors = np.linalg.eigh(kernel_values(chosen, landmarks) ** POWER + 1e-2 * np.eye(len(chosen)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    features = np.ones((len(words), len(chosen) + 1), np.float32)
    for start in range(0, len(words), 1000):
        part = slice(start, start + 1000)
        features[part, :-1] = kernel_values(words[part], landmarks) ** POWER @ whiten
    machine = ahead = np.zeros(features.shape[1], np.float32)
    rate = 1 / (float(np.linalg.norm(features.T @ (features * weight[:, None]), 2)) + 1e-4)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (features @ ahead))
        last, machine = machine, ahead + rate * (features.T @ (weight * sign * short) - 1e-4 * ahead)
        ahead = machine + step / (step + 3) * (machine - last)
    return ToxicWords([*toxic], landmarks, whiten @ machine[:-1], float(machine[-1]))


def learn_words(docs: DataFrame, labels: DataFrame, learn_from: Column, seed: int = 0) -> ToxicWords:
    """A machine learned from labelled documents (``doc_id``, ``toxic``) where ``learn_from`` holds.

    A sentence has its document's label.  In most sentences of a toxic document
    nothing is toxic, so they are represented by their telling words: those
    that occur under that label more often than chance explains.  After a first
    fit the clean words that look most toxic are added, and the fit is repeated.
    Without telling words every document scores near 0.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    known = labels.where(learn_from & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAINING_DOCS).drop("n")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint()
    sampled = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    found = _word_counts(texts.distinct()).checkpoint()
    bad, good = sampled.get(1, 0), sampled.get(0, 0)
    telling = _telling_words(found, bad, good)
    clean = found.where((F.col("good") > 0) & ~_enriched(bad, good)).select("word", "good")
    plain = clean.orderBy(F.xxhash64(F.lit(seed), "word"), "word").limit(CLEAN_WORDS).toPandas()
    if telling.empty or plain.empty:
        return ToxicWords([], Landmarks.of([]), np.zeros(0), -1.0)
    negative = dict(zip(plain["word"], plain["good"]))
    for _ in range(MINING_ROUNDS + 1):
        machine = fit_machine(dict(zip(telling["word"], telling["bad"])), negative)
        negative = {**negative, **_hardest(clean, machine)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = machine.count([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["toxic"], *map(pa.array, counts.T)], ["toxic", "hits", "words"])

    seen = texts.mapInArrow(count, "toxic int, hits double, words double").toPandas()
    total = seen.groupby("toxic").sum()
    share_clean, share_toxic = ((total["hits"] + 0.5) / (total["words"] + 1)).loc[[0, 1]]
    machine.gain, machine.loss = float(np.log(share_toxic / share_clean)), float(share_toxic - share_clean)
    weight = seen["toxic"].map({t: totals[t] / n for t, n in sampled.items()}).to_numpy()
    value = machine.evidence(seen[["hits", "words"]].to_numpy())
    machine.slope, machine.offset = logistic_line(value, seen["toxic"].to_numpy(), weight)
    return machine


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and in how many toxic (``bad``) and other (``good``) texts it occurs."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                distinct = sorted({w.strip(_MARKS) for w in split_words(text.as_py() or "")} - {""})
                yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.string()),
                                                  pa.array([toxic] * len(distinct), pa.int32())], ["word", "toxic"])

    return (texts.mapInArrow(words, "word string, toxic int").groupBy("word")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))


def _enriched(bad: int, good: int) -> Column:
    """Whether a word's share of toxic texts is over 20 times its share of the others."""
    return F.col("bad") * good > 20 * F.col("good") * bad


def _telling_words(found: DataFrame, bad: int, good: int) -> pd.DataFrame:
    """The words that mark toxic texts, by a likelihood ratio that allows for the number of words tried."""
    share = bad / max(bad + good, 1)
    part = lambda count, rate: F.when(F.col(count) > 0, F.col(count) * F.log(
        F.col(count) / ((F.col("bad") + F.col("good")) * rate))).otherwise(0.0)
    tried = found.where("bad > 1 and length(word) > 2")
    ratio = part("bad", share) + part("good", 1 - share)
    return (tried.withColumn("ratio", ratio)
            .where((F.col("ratio") > np.log(tried.count() + 1)) & _enriched(bad, good))
            .orderBy(F.col("ratio").desc(), "word").limit(TOXIC_WORDS).toPandas())


def _hardest(clean: DataFrame, machine: ToxicWords) -> dict[str, int]:
    """The clean words that cost the machine most, the worst last, with the number of texts that have them."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = machine.decide(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["good"], pa.array(values)], ["word", "good", "value"])

    worst = (clean.mapInArrow(decide, "word string, good long, value double").where("value > -1")
             .orderBy((F.col("value") + 1) * F.sqrt("good"), ascending=False).limit(CLEAN_WORDS).toPandas())
    return dict(zip(worst["word"][::-1], worst["good"][::-1]))


def score_toxicity(docs: DataFrame, machine: ToxicWords) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts have no words and score low."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.scores([t or "" for t in batch["text"][s:s + 512].to_pylist()])
                      for s in range(0, len(batch), 512)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double")
