"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

A benchmark item is searched for by all its windows of ten consecutive words; a
shorter item is one window.  Case, punctuation and white space don't count.

The search looks at a block of eight characters at a time.  A shift table tells how
far the search may jump from there without missing a window, so most of a text is
never looked at.  Where no jump is possible, the block selects a bucket of windows,
and only those are compared with the text.  All places of a batch of texts move on
together as numpy arrays.

Windows are sent to the tasks in blocks of bounded size.  Each further block costs
one more pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20  # of windows that are searched for in one pass
TEXTS = 512             # searched together

_SPACE = 32
_REGION = 1024  # bytes of text that one place of the search moves through
_REACH = 48     # longest start of a window that shifts are taken from

# Letters and digits stay, in lower case, and so do all bytes of characters beyond ASCII.
_PLAIN = np.full(256, _SPACE, np.uint8)
_PLAIN[0x80:] = np.arange(0x80, 0x100)
for _first, _last, _step in (("0", "9", 0), ("a", "z", 0), ("A", "Z", 32)):
    _range = np.arange(ord(_first), ord(_last) + 1)
    _PLAIN[_range] = _range + _step


def plain_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row as plain words, with a space before each text's first word and after every word.

    Also returns the places of the spaces, and how many of them come before each
    text and after the last.  Two spaces in a row part two texts.  A null text has
    no words.
    """
    nothing, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
    padded = pc.binary_join_element_wise(nothing, texts.fill_null("").cast(pa.large_string()), nothing, space)
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int64)[padded.offset:padded.offset + len(padded) + 1]
    plain = _PLAIN[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]]
    keep = plain != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[bounds[:-1] - bounds[0]] = True
    before = np.concatenate([[0], np.cumsum(keep)])[bounds - bounds[0]]
    plain = plain[keep]
    spaces = np.flatnonzero(plain == _SPACE)
    return plain, spaces, np.searchsorted(spaces, before)


@dataclass
class Windows:
    """Windows of the same number of words, ready to be searched for."""

    words: int
    reach: int          # bytes of each window's start that the tables cover
    shifts: np.ndarray  # by a block's hash: how far the search may move on
    buckets: dict[int, dict[bytes, int]]  # by the last block within reach: windows and their numbers

    @classmethod
    def of(cls, words: int, windows: dict[bytes, int]) -> Windows:
        reach = min(_REACH, min(map(len, windows)))
        starts = np.frombuffer(b"".join(w[:reach] for w in windows), np.uint8).reshape(-1, reach)
        size = min(8, reach)
        bits = min(24, max(12, (len(windows) * 64).bit_length()))
        shifts = np.full(1 << bits, reach - size + 1, np.uint8)
        for end in range(size, reach + 1):  # later blocks allow shorter jumps and replace earlier ones
            block = np.zeros((len(starts), 8), np.uint8)
            block[:, 8 - size:] = starts[:, end - size:end]
            block = block.view("<u8")[:, 0]
            shifts[_hash(block, bits)] = reach - end
        buckets = defaultdict(dict)
        for value, (window, number) in zip(block.tolist(), windows.items()):
            buckets[value][window] = number
        return cls(words, reach, shifts, dict(buckets))

    def find(self, plain: np.ndarray, spaces: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Where windows occur (the number of the space before the first word), and their numbers."""
        size, bits = min(8, self.reach), len(self.shifts).bit_length() - 1
        padded = np.concatenate([np.zeros(8, np.uint8), plain, np.zeros(self.reach, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))  # the eight bytes before each place
        place = np.arange(0, len(plain), _REGION)
        ends = np.minimum(place + _REGION, len(plain))
        found, values = [], []
        while len(place):
            block = blocks[place + self.reach] >> np.uint64(64 - 8 * size) << np.uint64(64 - 8 * size)
            shift = self.shifts[_hash(block, bits)]
            stop = np.flatnonzero(shift == 0)
            stop = stop[plain[place[stop]] == _SPACE]
            found.append(place[stop])
            values.append(block[stop])
            place = place + np.maximum(shift, 1)
            inside = place < ends
            place, ends = place[inside], ends[inside]
        found = np.concatenate([np.zeros(0, int), *found])
        ranks = np.searchsorted(spaces, found)
        whole = ranks + self.words < len(spaces)
        lasts = spaces[(ranks + self.words)[whole]] + 1
        text, at, numbers = plain.tobytes(), [], []
        for rank, first, last, value in zip(ranks[whole].tolist(), found[whole].tolist(), lasts.tolist(),
                                            np.concatenate([np.zeros(0, "<u8"), *values])[whole].tolist()):
            number = self.buckets.get(value, {}).get(text[first:last])
            if number is not None:
                at.append(rank)
                numbers.append(number)
        return np.array(at, int), numbers


def _hash(blocks: np.ndarray, bits: int) -> np.ndarray:
    return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def item_windows(items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` (as string), ``words`` and ``window`` (plain text) of every window of the ``items``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                plain, spaces, _ = plain_words(batch["text"][row:row + 1])
                text, count = plain.tobytes(), min(words, len(spaces) - 1)
                starts = range(len(spaces) - count if count else 0)
                for some in range(0, len(starts), 10_000):
                    part = [text[spaces[n]:spaces[n + count] + 1] for n in starts[some:some + 10_000]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch["item_id"][row].as_py()] * len(part), pa.string()),
                         pa.array([count] * len(part), pa.int32()), pa.array(part, pa.binary())],
                        ["item_id", "words", "window"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        run, "item_id string, words int, window binary")


def find_passages(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """The passages of every document that an item of a benchmark (``item_id``, ``text``) holds too.

    Columns: ``doc_id``; ``n_words``; ``spans``, the stretches of words (``first``,
    from 0, and ``words``) that lie in an occurrence of a window; ``items``, the
    ids as strings of all items with a window there.  Null and wordless texts
    have no words and no spans; such items are never found.  Items that share an id count as one,
    and an item without an id marks spans but isn't listed.
    """
    windows = item_windows(items, words).checkpoint()
    size = windows.agg(F.sum(F.length("window"))).first()[0] or 0
    passes = max(1, ceil(size / BLOCK_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        block = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(passes)) == number).toArrow()
        rows = rows.mapInArrow(_search(*_tables(block), keep_text=number + 1 < passes), rows.schema)
        if number + 1 < passes:
            rows = rows.checkpoint()
    return rows.drop("text")


_SPANS = "array<struct<first: long, words: long>>"
_SPANS_ARROW = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))


def _tables(block: pa.Table) -> tuple[list[Windows], list[list[str]]]:
    """The windows of a block by their number of words, and the items that hold each of them."""
    numbers: dict[int, dict[bytes, int]] = defaultdict(dict)
    holders: list[list[str]] = []
    for item, words, window in zip(*(block[c].to_pylist() for c in ("item_id", "words", "window"))):
        number = numbers[words].setdefault(window, len(holders))
        if number == len(holders):
            holders.append([])
        if item is not None:
            holders[number].append(item)
    return [Windows.of(words, windows) for words, windows in numbers.items()], holders


def _search(tables: list[Windows], holders: list[list[str]], keep_text: bool):
    """A pass over documents that adds the passages found to ``spans`` and ``items``."""
    def batch_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        plain, spaces, bounds = plain_words(batch["text"])
        edges = np.zeros(len(spaces) + 1, int)  # where stretches of found words begin and end
        items = [set(i) for i in batch["items"].to_pylist()]
        for text, spans in enumerate(batch["spans"].to_pylist()):
            for span in spans:
                edges[bounds[text] + span["first"]] += 1
                edges[bounds[text] + span["first"] + span["words"]] -= 1
        for table in tables:
            at, numbers = table.find(plain, spaces)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + table.words, -1)
            for text, number in {*zip((np.searchsorted(bounds, at, "right") - 1).tolist(), numbers)}:
                items[text].update(holders[number])
        turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
        firsts, lengths = turns[::2], turns[1::2] - turns[::2]
        owner = np.searchsorted(bounds, firsts, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(firsts - bounds[owner]), pa.array(lengths)], ["first", "words"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()), spans)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text"] if keep_text else pa.nulls(len(batch), pa.string()),
             pa.array(np.diff(bounds) - 1, pa.int64()), spans.cast(_SPANS_ARROW),
             pa.array(map(sorted, items), pa.list_(pa.string()))], batch.schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), TEXTS):
                yield batch_of(batch.slice(row, TEXTS))

    return run
