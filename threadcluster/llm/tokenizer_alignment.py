"""Token sequences of two tokenizers aligned over the bytes that they share.

Both tokenizers encode a space and the text.  Where a token of each ends at the same
byte, the sequences can be cut, and the tokens between two cuts form a group.  Two
tokens are linked if their bytes overlap.

The shared ends come from a galloping intersection: each end in the shorter list is
searched for in the longer one, by doubling steps and then by halving.  The places
found cut the groups, and their differences give the range of tokens that a token
overlaps.  All ends of a batch of texts are searched for together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadcluster.llm.pieces import split_pieces, tokenizer_file

BLOCK_PAIRS = 4_000_000   # pairs of ids whose counts are sent to the tasks at once
CACHED_PIECES = 250_000   # a worker process remembers so many, then starts afresh
BATCH_SIZE = 1 << 18       # bytes of text that are aligned together
COUNTED_PAIRS = 1_000_000  # held by a task before it passes their counts on

_ID = np.int64(1) << 32  # a pair of ids as one number: a * 2**32 + b
_OTHER = -1  # stands for a piece whose tokens don't spell it


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32)))


class Tokenizer:
    """Encodes pieces of text that start with white space, and knows the bytes of every token."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self._encode = encode
        self.tokens = tokens
        self._spelling = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([*map(len, tokens)], np.int64)
        self.kind = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")  # in which ids are stored

    def ids(self, pieces: list[bytes]) -> pa.ListArray:
        """The ids of each piece, or only _OTHER if its tokens don't spell it."""
        found = self._encode([p.decode() for p in pieces])
        lists = _lists(np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([0, *map(len, found)]))
        spelt = self._spelling.take(lists.values).buffers()[2]
        lengths = np.cumsum(np.append(0, self.lengths[lists.values.to_numpy()]))[lists.offsets.to_numpy()]
        if np.array_equal(lengths, np.cumsum([0, *map(len, pieces)])) and spelt == pa.py_buffer(b"".join(pieces)):
            return lists
        return pa.array([ids if b"".join(self.tokens[n] for n in ids) == piece else [_OTHER]
                         for ids, piece in zip(found, pieces)], lists.type)


class PieceMemory:
    """Encodes pieces by several tokenizers and remembers up to CACHED_PIECES of them, then starts afresh."""

    def __init__(self, *tokenizers: Tokenizer):
        self.tokenizers = tokenizers
        self._forget()

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self.tokenizers]

    def ids(self, pieces: pa.DictionaryArray) -> list[pa.ListArray]:
        """The ids of every piece, for each tokenizer."""
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._places) > CACHED_PIECES:
            self._forget()
        if new := [p for p in distinct if p not in self._places]:
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
            self._ids = [pa.concat_arrays([ids, t.ids(new)]) for ids, t in zip(self._ids, self.tokenizers)]
        places = pa.array([self._places[p] for p in distinct], pa.int64()).take(pieces.indices)
        return [ids.take(places) for ids in self._ids]


@lru_cache(maxsize=1)
def _memory(a_path: str, b_path: str) -> PieceMemory:
    """One memory for each worker process."""
    return PieceMemory(byte_level_tokenizer(a_path), piece_tokenizer(b_path))


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE file of the tokenizers library; its special tokens are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer as Library

    library = Library.from_file(path)
    library.encode_special_tokens = True
    # Byte-level files write printable characters as themselves and other bytes, in order, from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}
    tokens = [library.id_to_token(n) or "" for n in range(library.get_vocab_size())]
    return Tokenizer(lambda pieces: [e.ids for e in library.encode_batch_fast(pieces, add_special_tokens=False)],
                     [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens])


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> Tokenizer:
    """A sentencepiece model, which puts a space in front of what it encodes."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    names = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    tokens = [bytes([int(m[1], 16)]) if (m := re.fullmatch("<0x(..)>", name)) else name.replace("▁", " ").encode()
              for name in names]
    space = library.piece_to_id("▁")

    def encode(pieces: list[str]) -> list[list[int]]:
        # A piece that starts with a space leaves it to the library; the one that others get is taken off again.
        found = library.encode([p.removeprefix(" ") for p in pieces], num_threads=1)
        return [[space] if p == " " else ids if p[0] == " " else ids[1:] for p, ids in zip(pieces, found)]

    return Tokenizer(encode, tokens)


def common_pieces(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces that both tokenizers encode independently of each other, and how many come before each text.

    These are white space with the word after it.  Sentencepiece joins a carriage
    return to what stands before it, so no piece starts with one.
    """
    pieces, bounds = split_pieces(texts)
    _, ends, data = pieces.buffers()
    ends, data = np.frombuffer(ends, np.int32)[:len(pieces) + 1], np.frombuffer(data or b"", np.uint8)
    starts = np.flatnonzero(data[ends[:-1]] != ord("\r")) if len(pieces) else np.zeros(0, int)
    kept = pa.Array.from_buffers(pa.binary(), len(starts),
                                 [None, pa.py_buffer(np.append(ends[starts], ends[-1:]).astype(np.int32)), pa.py_buffer(data)])
    return kept.dictionary_encode(), np.searchsorted(starts, bounds)


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """For each end in ``short``, the place of the first end in ``long`` that isn't before it.

    Both lists ascend and have the same last end.  ``start`` says where to begin
    each search; a good guess makes it short and a bad one doesn't change the result.
    """
    last = len(long) - 1
    low = np.zeros(len(short), np.int64) if start is None else np.clip(start, 0, last)
    high = low.copy()
    forward = long[low] < short
    for ahead in (True, False):  # double the steps until the end lies between low and high
        moving, size = np.flatnonzero(forward == ahead), 1
        near, far = (low, high) if ahead else (high, low)
        while len(moving):
            near[moving] = far[moving]
            far[moving] = np.clip(far[moving] + (size if ahead else -size), 0, last)
            at = far[moving]
            moving = moving[(long[at] < short[moving]) if ahead else (long[at] >= short[moving]) & (at > 0)]
            size *= 2
    between = np.flatnonzero(low < high)
    while len(between):  # then halve the stretch in between
        middle = (low[between] + high[between]) // 2
        before = long[middle] < short[between]
        low[between[before]], high[between[~before]] = middle[before] + 1, middle[~before]
        between = between[low[between] < high[between]]
    return low


@dataclass
class Overlaps:
    """The groups and links of two token sequences over the same bytes."""

    a_groups: np.ndarray  # tokens of each sequence before the end of each group
    b_groups: np.ndarray
    a_links: np.ndarray   # places of the linked tokens in each sequence
    b_links: np.ndarray

    @classmethod
    def of(cls, a_ends: np.ndarray, b_ends: np.ndarray) -> Overlaps:
        if len(a_ends) > len(b_ends):
            other = cls.of(b_ends, a_ends)
            return cls(other.b_groups, other.a_groups, other.b_links, other.a_links)
        # A few ends are searched for first, and the others start from between their places.
        every, few = np.arange(len(a_ends)), np.arange(0, len(a_ends), 32)
        if len(few):
            start = np.interp(every, few, gallop(a_ends[few], b_ends, few)).astype(np.int64)
        place = gallop(a_ends, b_ends, start if len(few) else None)
        shared = b_ends[place] == a_ends
        firsts = np.concatenate([np.zeros(1, np.int64), place + shared])[:-1]
        counts = place - firsts + 1
        a_links = np.repeat(np.arange(len(a_ends)), counts)
        b_links = np.arange(len(a_links)) - np.repeat(np.cumsum(counts) - counts - firsts, counts)
        return cls(np.flatnonzero(shared) + 1, place[shared] + 1, a_links, b_links)


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold BATCH_SIZE at most by ``sizes``, or little more than one large row."""
    turns = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_SIZE, prepend=0, append=-1))
    for first, end in zip([0, *turns.tolist()], [*turns.tolist(), len(batch)]):
        if end > first:
            yield batch.slice(first, end - first)


def _packed(values: np.ndarray, ends: np.ndarray, kind: np.dtype) -> pa.Array:
    """One binary value for each stretch of ``values``; ids take far less room so than as arrays."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * kind.itemsize).astype(np.int32)), pa.py_buffer(values.astype(kind))])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of a packed column in a row, and how many come before each stretch and after the last."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    return np.frombuffer(data.tobytes(), kind).astype(np.int64), (ends - ends[0]).astype(np.int64) // kind.itemsize


def encode_twice(docs: DataFrame, tokenizer_dir: str | None = None, a_name: str = "byte_bpe_50k.json",
                 b_name: str = "piece_bpe_32k.model") -> DataFrame:
    """``doc_id`` and the tokens ``a_ids`` and ``b_ids`` of a space and the text by two tokenizers.

    Both are packed as little-endian unsigned integers, of 16 bits if the vocabulary
    allows it and else of 32.  They are empty for a null or empty text, and for one
    that a tokenizer doesn't give back byte for byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(tokenizer_file(tokenizer_dir, a_name), tokenizer_file(tokenizer_dir, b_name))
        space, nothing = pa.scalar(" "), pa.scalar("")
        for whole in batches:
            for batch in _slices(whole, pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy()):
                texts = batch["text"].fill_null("")
                pieces, bounds = common_pieces(pc.binary_join_element_wise(space, texts, nothing))
                found = [(ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))[bounds])
                         for ids in memory.ids(pieces)]
                good = pc.binary_length(texts).to_numpy() > 0
                for ids, ends in found:
                    wrong = np.concatenate([[0], np.cumsum(ids == _OTHER)])
                    good &= wrong[ends[1:]] == wrong[ends[:-1]]
                packed = [_packed(ids[np.repeat(good, np.diff(ends))], np.append(0, np.cumsum(np.diff(ends) * good)), t.kind)
                          for (ids, ends), t in zip(found, memory.tokenizers)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *packed], ["doc_id", "a_ids", "b_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, a_ids binary, b_ids binary")


@dataclass
class Aligned:
    """The aligned tokens of some documents in a row."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray  # tokens before each document and after the last
    b_bounds: np.ndarray
    overlaps: Overlaps
    pairs: np.ndarray     # the distinct linked pairs of ids
    link_pairs: np.ndarray  # the place in ``pairs`` of each link
    bounds: np.ndarray    # links before each document and after the last

    @classmethod
    def of(cls, batch: pa.RecordBatch, a: Tokenizer, b: Tokenizer) -> Aligned:
        (a_ids, a_bounds), (b_ids, b_bounds) = _unpacked(batch["a_ids"], a.kind), _unpacked(batch["b_ids"], b.kind)
        overlaps = Overlaps.of(np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids]))
        link_pairs, pairs = pd.factorize(a_ids[overlaps.a_links] * _ID + b_ids[overlaps.b_links])
        bounds = np.searchsorted(overlaps.a_links, a_bounds)
        return cls(a_ids, b_ids, a_bounds, b_bounds, overlaps, pairs, link_pairs, bounds)


def _aligned(batches: Iterator[pa.RecordBatch], paths: list[str]) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    tokenizers = byte_level_tokenizer(paths[0]), piece_tokenizer(paths[1])
    _memory.cache_clear()  # this worker may have encoded before; its pieces are no longer needed
    for whole in batches:
        for batch in _slices(whole, pc.binary_length(whole["a_ids"]).to_numpy() * 2):
            yield batch, Aligned.of(batch, *tokenizers)


def count_links(encoded: DataFrame, paths: list[str]) -> DataFrame:
    """Every linked pair of ids, ``a_id`` and ``b_id``, and how many ``documents`` hold it linked.

    ``paths`` are the files of both tokenizers.  Tasks add up their own counts first.
    """
    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pairs, which = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([c for _, c in parts])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs // _ID), pa.array(pairs % _ID), pa.array(counts)],
                                          ["a_id", "b_id", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch, found in _aligned(batches, paths):
            owner = np.repeat(np.arange(len(batch)), np.diff(found.bounds))
            once = pd.unique(owner * len(found.pairs) + found.link_pairs) % max(len(found.pairs), 1)
            held.append((found.pairs, np.bincount(once, minlength=len(found.pairs))))
            if sum(len(p) for p, _ in held) > COUNTED_PAIRS:
                yield added(held)
                held = []
        if held:
            yield added(held)

    return (encoded.select("a_ids", "b_ids").mapInArrow(run, "a_id long, b_id long, documents long")
            .groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents")))


def _groups(found: Aligned, texts: pa.Array, size: int) -> pa.Array:
    """The groups of each document as text.  ``texts`` holds each id before each mark; see :func:`_marked_ids`."""
    own, count = found.overlaps, len(found.a_ids) + len(found.b_ids)
    a_sizes, b_sizes = (np.diff(ends, prepend=0) for ends in (own.a_groups, own.b_groups))
    a_places = np.arange(len(found.a_ids)) + np.repeat(own.b_groups - b_sizes, a_sizes)
    b_places = np.arange(len(found.b_ids)) + np.repeat(own.a_groups, b_sizes)
    tokens, marks = np.zeros(count, np.int64), np.zeros(count, np.int64)
    tokens[a_places], tokens[b_places] = found.a_ids, found.b_ids
    marks[a_places[own.a_groups - 1]], marks[b_places[own.b_groups - 1]] = 1, 2
    ends = found.a_bounds + found.b_bounds
    marks[ends[1:][np.diff(ends) > 0] - 1] = 3
    joined = texts.take(pa.array(marks * size + tokens))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ends] if count else np.zeros(len(ends), np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])


@lru_cache(maxsize=2)
def _marked_ids(size: int) -> pa.Array:
    """The ids below ``size`` as text before a comma, then all before a bar, a semicolon and nothing."""
    return pa.array([f"{n}{mark}" for mark in (",", "|", ";", "") for n in range(size)], pa.large_string())


def describe_links(encoded: DataFrame, counts: DataFrame, paths: list[str]) -> DataFrame:
    """The groups and links of every document, weighed by how common each linked pair is.

    Columns: ``doc_id``; ``groups``, as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    tokenizers; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links
    that are the most common ones of their ``a_id``, ties included; ``count_sum``,
    the ``documents`` of ``counts`` (from :func:`count_links`) summed over all links.

    Counts go to the tasks in blocks of BLOCK_PAIRS; each further block costs one
    more pass over the tokens.
    """
    best = counts.groupBy(F.col("a_id").alias("of_id")).agg(F.max("documents").alias("most"))
    known = (counts.join(best, F.col("a_id") == F.col("of_id"))
             .select((F.col("a_id") * int(_ID) + F.col("b_id")).alias("pair"), "documents",
                     (F.col("documents") == F.col("most")).alias("best")).checkpoint())
    passes = max(1, ceil(known.count() / BLOCK_PAIRS))
    zero = F.lit(0).cast("long")
    rows = encoded.select("doc_id", "a_ids", "b_ids", F.lit(None).cast("string").alias("groups"),
                          *[zero.alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")])
    for number in range(passes):
        block = known.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == number).orderBy("pair").toArrow()
        table = encoded.sparkSession.sparkContext.broadcast(
            tuple(block[c].to_numpy() for c in ("pair", "documents", "best")))
        rows = rows.mapInArrow(_weigh(table, paths, last=number + 1 == passes), rows.schema)
        if number + 1 < passes:
            rows = rows.checkpoint()
    return rows.drop("a_ids", "b_ids")


def _weigh(table, paths: list[str], last: bool):
    """A pass that adds a block of counts; the last one also writes the groups and lets the tokens go."""
    def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[bounds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = table.value
        for batch, found in _aligned(batches, paths):
            place = np.minimum(np.searchsorted(pairs, found.pairs), max(len(pairs) - 1, 0))
            here = pairs[place] == found.pairs if len(pairs) else np.zeros(len(found.pairs), bool)
            n_best, count_sum = (
                per_document(np.where(here, values[place] if len(pairs) else 0, 0)[found.link_pairs], found.bounds)
                + batch[name].to_numpy() for name, values in (("n_best", best), ("count_sum", documents)))
            own = batch["a_ids"], batch["b_ids"], batch["groups"]
            if last:
                size = int(max(found.a_ids.max(initial=0), found.b_ids.max(initial=0))).bit_length()
                texts = _marked_ids(1 << max(size, 16))
                own = (*[pa.nulls(len(batch), pa.binary())] * 2, _groups(found, texts, len(texts) // 4))
            n_groups = np.diff(np.searchsorted(found.overlaps.a_groups, found.a_bounds, "right"))
            numbers = [np.diff(found.a_bounds), np.diff(found.b_bounds), n_groups, np.diff(found.bounds), n_best, count_sum]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *own, *[pa.array(n, pa.int64()) for n in numbers]],
                                             batch.schema.names)

    return run
