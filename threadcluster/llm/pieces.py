"""Texts as pieces that a byte-level BPE encodes independently of each other."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The characters with the Unicode property White_Space, by their length in UTF-8.
_WHITE_1 = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
_WHITE_2 = [int.from_bytes(c.encode()) for c in "\x85\xa0"]
_WHITE_3 = [int.from_bytes(chr(c).encode())
            for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_LONGER = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])  # their first bytes


def tokenizer_file(folder: str | None, name: str) -> str:
    """The path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    white = _WHITE_1[data]
    first = np.flatnonzero(_LONGER[data])
    if len(first):
        padded = np.concatenate([data, [0, 0]]).astype(np.int32)
        two = padded[first] << 8 | padded[first + 1]
        three = first[np.isin(two << 8 | padded[first + 2], _WHITE_3)]
        two = first[np.isin(two, _WHITE_2)]
        white[np.concatenate([two, two + 1, three, three + 1, three + 2])] = True
    return white


def split_pieces(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The pieces of all texts in order, and how many pieces come before each text and after the last.

    A piece is white space with the word after it.  The split pattern of
    byte-level BPE never joins a character with white space after it, so it
    splits each piece as it splits the whole text.  A null text has no pieces.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    white = _white_space(data)
    starts = white.copy()
    starts[1:] &= ~white[:-1]
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pieces, np.searchsorted(starts, bounds)


class PieceEncoder:
    """Encodes texts by looking up pieces that were encoded before.

    ``encode_new`` turns a list of pieces into their token ids as little-endian
    32-bit integers.  Up to ``capacity`` pieces are remembered; beyond that the
    memory starts afresh, and the result stays the same.
    """

    def __init__(self, encode_new: Callable[[list[bytes]], list[bytes]], capacity: int = 600_000):
        self._encode_new = encode_new
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many ids come before each text and after the last."""
        pieces, bounds = split_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self._known) > self._capacity:
            self._known = {}
        new = [p for p in distinct if p not in self._known]
        self._known.update(zip(new, self._encode_new(new)))
        ids = pa.array([self._known[p] for p in distinct], pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(ids) + 1] // 4 if len(ids) else np.zeros(1, np.int64)
        return np.frombuffer(data or b"", "<i4")[:ends[-1]], ends[bounds]
