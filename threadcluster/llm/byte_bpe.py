"""Byte-level BPE encoding and decoding on padded numpy matrices.

The distinct pieces of a batch are encoded together.  Pieces of one length form
a matrix with a row for each.  In every round each row merges its leftmost pair
of lowest rank, and the row closes up, so the matrix loses one column; rows
with no pair left are done.  Pairs are looked up in a hash table of numpy
arrays.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadcluster.llm.pieces import PieceEncoder, tokenizer_file

# The published split pattern of this vocabulary, with white space as the
# Unicode property of that name.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = np.int32(2**31 - 1)
# Longer pieces merge one by one from a heap: a matrix row takes a round for
# each merge, which is too slow for a piece of many thousand bytes.
MATRIX_BYTES = 256
BATCH_ROWS = 512  # encoded or decoded together


class PairTable:
    """Ranks of token pairs in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        keys, values = np.array([p[0] for p in pairs], np.int64), np.array([p[1] for p in pairs], np.int32)
        self._bits = max(4, int(len(pairs) * 4).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, NO_RANK, np.int32)
        slots = self._slot(keys)
        while len(keys):  # of the pairs that want one slot the first gets it, the others move on
            free = self._keys[slots] == -1
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self._keys[slots[placed]], self._values[slots[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & (len(self._keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or ``NO_RANK`` where they don't merge."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slot(keys)
        found = self._keys[slots]
        ranks = np.where(found == keys, self._values[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self._values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return ranks.reshape(left.shape)


class Vocabulary:
    """A rank file with its pair table."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(ranks)
        self._split = regex.compile(SPLIT_PATTERN)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian 32-bit integers."""
        # The pattern leaves a word of plain letters whole, with or without a space before it.
        split = {p: [part.encode() for part in self._split.findall(p.decode())]
                 for p in pieces if not p.removeprefix(b" ").isalpha()}
        distinct = list(set(pieces).difference(split).union(*split.values()))
        ids = dict(zip(distinct, self.encode_parts(distinct)))
        return [b"".join(map(ids.__getitem__, split[p])) if p in split else ids[p] for p in pieces]

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The same for parts that the pattern does not split any further."""
        lengths = np.array([len(p) for p in parts], np.int64)
        out: list[bytes] = [b""] * len(parts)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            if length > MATRIX_BYTES:
                for r in rows.tolist():
                    out[r] = self._merge_long(parts[r])
            elif length:
                raw = np.frombuffer(b"".join([parts[r] for r in rows.tolist()]), np.uint8)
                self._merge_rows(self.byte_ids[raw.reshape(-1, length)], rows, out)
        return out

    def _merge_rows(self, ids: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        ranks = self.pairs.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if ids.shape[1] == 1:
                best = np.zeros(len(rows), np.int64)
                lowest = np.full(len(rows), NO_RANK)
            else:
                best = ranks.argmin(1)  # the leftmost of equals
                lowest = ranks[np.arange(len(rows)), best]
            done = lowest == NO_RANK
            if done.any():
                width, raw = 4 * ids.shape[1], ids[done].astype("<u4").tobytes()
                for n, r in enumerate(rows[done].tolist()):
                    out[r] = raw[n * width:(n + 1) * width]
                rows, ids, ranks, best, lowest = (x[~done] for x in (rows, ids, ranks, best, lowest))
                if not len(rows):
                    return
            at = np.arange(len(rows))
            ids[at, best] = lowest
            ids = _without(ids, at, best + 1)
            ranks = _without(ranks, at, best)
            width = ids.shape[1]
            for place in (best - 1, best):  # the pairs on both sides of the new token
                inside = (place >= 0) & (place < width - 1)
                r, p = at[inside], place[inside]
                ranks[r, p] = self.pairs.rank(ids[r, p], ids[r, p + 1])

    def _merge_long(self, part: bytes) -> bytes:
        ids = self.byte_ids[np.frombuffer(part, np.uint8)]
        ranks = self.pairs.rank(ids[:-1], ids[1:])
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks.tolist()) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    new = self._rank_of(ids[a], ids[b])
                    if new != NO_RANK:
                        heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    @lru_cache(maxsize=1 << 16)
    def _rank_of(self, left: int, right: int) -> int:
        return int(self.pairs.rank(np.array([left]), np.array([right]))[0])


def _without(matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The matrix with one element of each row taken out."""
    keep = np.ones(matrix.shape, bool)
    keep[rows, columns] = False
    return matrix[keep].reshape(len(matrix), -1)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[Vocabulary, PieceEncoder]:
    """One vocabulary for each worker process and rank file."""
    vocabulary = Vocabulary(path)
    return vocabulary, PieceEncoder(vocabulary.encode_pieces)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None,
                 tokenizer_name: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """``docs`` without ``text``, and its ``token_ids`` (array<int>) instead.

    A null text is empty and gives an empty array.  A ``token_ids`` column that
    ``docs`` has already is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _vocabulary(tokenizer_file(tokenizer_dir, tokenizer_name))
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids, ends = encoder.encode(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in others), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                    [*others, "token_ids"])

    others = [c for c in docs.columns if c not in ("text", "token_ids")]
    rows = docs.select(*others, "text")
    schema = rows.select(*others, F.array(F.lit(0)).alias("token_ids")).schema
    return rows.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, tokenizer_dir: str | None = None,
                  tokenizer_name: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for, as ``decoded`` (binary)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _vocabulary(tokenizer_file(tokenizer_dir, tokenizer_name))
        tokens = pa.array(vocabulary.tokens, pa.large_binary())
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                _, ends, data = tokens.take(part["token_ids"].flatten()).buffers()
                counts = part["token_ids"].value_lengths().fill_null(0).to_numpy()
                # The bytes of all tokens lie in order already, so a text is a stretch of them.
                ends = np.frombuffer(ends, np.int64)[np.append(0, np.cumsum(counts))].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), data])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(b"")).schema)
