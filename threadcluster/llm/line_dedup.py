"""Removal of passages that an earlier document holds already.

Every stretch of ``min_words`` words that an earlier document has too, wherever in
a line it begins or ends, is deleted from the later one; overlapping stretches
make up longer passages.  Only the words count, not the space between them.

Comparing every stretch of the corpus would be costly, so most are ruled out first.
The anchor of a stretch is the smallest hash among the shorter word windows within
it.  Equal stretches have equal anchors, and neighbouring ones mostly share theirs,
so there are few anchors.  Those that several documents have are kept as a bitmap,
and only stretches with such an anchor are compared.  If an anchor's neighbouring
stretches are the same in all documents, they are compared as one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
CHUNK_BYTES = 300_000  # texts are hashed together up to this size
# Of the bitmaps of anchors, in bits.  A full one rules out less, and the result stays the same.
LEAST_BITS, MOST_BITS = 16, 27

_WIDE_SPACES = [c.encode() for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]
_WIDE = {size: np.array([int.from_bytes(c) for c in _WIDE_SPACES if len(c) == size]) for size in (2, 3)}
# 1: a space, 2: perhaps the start of a wider one.
_KINDS = bytearray(256)
for _byte in (*range(9, 14), *range(28, 33)):
    _KINDS[_byte] = 1
for _code in _WIDE_SPACES:
    _KINDS[_code[0]] = 2

_BASE = 0x9E3779B97F4A7C15
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, 2 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    out = (sums[size:] - sums[:-size]) * _power(pow(_BASE, -1, 1 << 64), len(words) + 1 - size)
    return _mixed(out)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of a value spread over all bits."""
    for _ in range(2):
        values = values ^ (values >> np.uint64(32))
        values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, eight bytes at a time."""
    eight = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    length = ends - starts
    out = _mixed((eight[starts] & _FIRST_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64))
    left, done = np.flatnonzero(length > 8), 8
    while len(left):
        more = eight[starts[left] + done] & _FIRST_BYTES[np.minimum(length[left] - done, 8)]
        out[left] = _mixed(out[left] * np.uint64(_BASE) + more)
        done += 8
        left = left[length[left] > done]
    return out


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end, as :meth:`str.split` parts them."""
    raw, kinds = np.frombuffer(text, np.uint8), np.frombuffer(text.translate(_KINDS), np.uint8)
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = kinds == 1
    leads = np.flatnonzero(kinds == 2)
    for size, codes in _WIDE.items():
        at = leads[leads + size <= len(raw)]
        value = sum(raw[at + n].astype(np.int64) << 8 * (size - 1 - n) for n in range(size))
        found = at[np.isin(value, codes)]
        for n in range(size):
            space[found + 1 + n] = True
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of every ``count`` values in a row."""
    width = 1
    while width < count:
        step = min(width, count - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


@dataclass
class Stretches:
    """All stretches of some texts, in runs of neighbours that have the same anchor."""

    hashes: np.ndarray   # stretch
    first: np.ndarray    # run: its first stretch
    length: np.ndarray   # run: the number of its stretches
    anchors: np.ndarray  # run
    owner: np.ndarray    # run: the number of its text
    place: np.ndarray    # run: the number of its first word in the text

    @classmethod
    def of(cls, texts: list[bytes], min_words: int) -> Stretches | None:
        """The stretches of ``min_words`` words; None if there are none."""
        text = b"\n".join(texts)
        starts, ends = word_spans(text)
        count = len(starts) - min_words + 1
        if count < 1:
            return None
        words = _word_hashes(text, starts, ends)
        short = max(1, min_words // 2)
        hashes = _window_hashes(words, min_words)
        anchors = _smallest(_window_hashes(words, short), min_words - short + 1)
        # The number of the first word of each text, and of those whose stretch would run into the next text.
        begin = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        last = np.maximum(begin[1:] - min_words + 1, begin[:-1])
        cuts = np.zeros(len(starts) + 1, bool)
        cuts[begin], cuts[last] = True, True
        cuts[1:count] |= anchors[1:] != anchors[:-1]
        first = np.flatnonzero(cuts[:count])
        length = np.diff(np.append(first, count))
        owner = np.searchsorted(begin, first, side="right") - 1
        inside = first < last[owner]
        first, length, owner = first[inside], length[inside], owner[inside]
        return cls(hashes, first, length, anchors[first], owner, first - begin[owner]) if len(first) else None

    def together(self) -> np.ndarray:
        """A hash of each run."""
        sums = np.append(np.uint64(0), np.cumsum(self.hashes))
        return sums[self.first + self.length] - sums[self.first]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Document ids and texts, up to ``CHUNK_BYTES`` or one text at a time."""
    for batch in batches:
        texts = [t or b"" for t in batch["text"].to_pylist()]
        ids = batch["doc_id"].to_numpy()
        start = size = 0
        for n, text in enumerate(texts):
            if size and size + len(text) > CHUNK_BYTES:
                yield ids[start:n], texts[start:n]
                start, size = n, 0
            size += len(text)
        if texts:
            yield ids[start:], texts[start:]


def _has(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = anchors & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _shared_anchors(texts: DataFrame, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the anchors that several documents have, and of those among them whose stretches differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _chunks(batches):
            runs = Stretches.of(part, min_words)
            if runs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[runs.owner]), pa.array(runs.anchors.view(np.int64)),
                     pa.array(runs.together().view(np.int64))], ["doc_id", "anchor", "together"])

    shared = (texts.mapInArrow(run, "doc_id long, anchor long, together long").groupBy("anchor")
              .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                   (F.min("together") != F.max("together")).alias("differ"))
              .where("first_id < last_id").select("anchor", "differ").checkpoint())
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * shared.count()).bit_length()))
    bit = F.col("anchor").bitwiseAND(F.lit((1 << bits) - 1))
    one = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    found = (shared.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(one).alias("all"), F.bit_or(F.when(F.col("differ"), one).otherwise(F.lit(0).cast("long"))).alias("differ"))
             .toArrow())
    maps = np.zeros((2, 1 << bits - 6), np.uint64)
    for bitmap, column in zip(maps, ("all", "differ")):
        bitmap[found["at"].to_numpy()] = found[column].to_numpy().view(np.uint64)
    return maps[0], maps[1]


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The words to delete, where there are any: ``doc_id``, ``text_crc32`` and ``spans``.

    A span has the number of its first word (``place``) and of its words
    (``length``); spans overlap.  Rows of equal ``doc_id`` do not count as earlier
    than each other; rows without ``doc_id`` take no part.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    shared, differing = _shared_anchors(texts, min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _chunks(batches):
            runs = Stretches.of(part, min_words)
            hit = np.flatnonzero(_has(shared, runs.anchors)) if runs else ()
            if not len(hit):
                continue
            # A stretch stands alone where its anchor's stretches differ, else with its run.
            alone = _has(differing, runs.anchors[hit])
            whole, single = hit[~alone], np.repeat(hit[alone], runs.length[hit[alone]])
            step = np.arange(len(single)) - np.searchsorted(single, single)
            hashes = np.concatenate([runs.together()[whole], runs.hashes[runs.first[single] + step]])
            owner = runs.owner[np.concatenate([whole, single])]
            place = np.concatenate([runs.place[whole], runs.place[single] + step])
            length = np.concatenate([runs.length[whole], np.ones(len(single), np.int64)]) + min_words - 1
            crc = np.array([zlib.crc32(t) for t in part], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[owner]), pa.array(crc[owner]),
                 pa.array(place.astype(np.int32)), pa.array(length.astype(np.int32))],
                ["hash", "doc_id", "text_crc32", "place", "length"])

    found = texts.mapInArrow(run, "hash long, doc_id long, text_crc32 long, place int, length int")
    held = (found.groupBy(F.col("hash").alias("of_hash"))
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .where("first_id < last_id").select("of_hash", "first_id").checkpoint())
    return (found.join(held, F.col("hash") == F.col("of_hash")).where("doc_id > first_id")
            .groupBy("doc_id", "text_crc32").agg(F.collect_list(F.struct("place", "length")).alias("spans")))


def cut_words(text: str, gone: np.ndarray) -> tuple[str, list[int]]:
    """``text`` without the words marked in ``gone``, and the numbers of the lines that went.

    A line goes if it loses all its words.  In other lines one space stands for
    what was cut between two words.
    """
    raw = text.encode()
    starts, ends = word_spans(raw)
    lines = raw.split(b"\n")
    afters = np.cumsum([len(line) + 1 for line in lines]) - 1
    lasts = np.searchsorted(starts, afters)
    losses = np.diff(np.append(0, np.cumsum(gone))[np.append(0, lasts)])
    kept, removed, begin, word = [], [], 0, 0
    for number, (line, after, last, lost) in enumerate(zip(lines, afters.tolist(), lasts.tolist(), losses.tolist())):
        if not lost:
            kept.append(line)
        elif lost == last - word:
            removed.append(number)
        else:
            edges = np.flatnonzero(np.diff(gone[word:last], prepend=True, append=True)) + word
            parts = [raw[begin if a == word else starts[a]:after if b == last else ends[b - 1]]
                     for a, b in zip(edges[::2], edges[1::2])]
            kept.append(b" ".join(parts))
        begin, word = after + 1, last
    return b"\n".join(kept).decode(), removed


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` less its repeated passages, and ``removed_lines``.

    ``removed_lines`` has the numbers, from 0, of the lines that went as a whole;
    a passage that begins or ends within a line leaves the rest of that line.
    Every row of ``docs`` comes back with its other columns; a document that
    consists of repeated passages keeps an empty text, and a null text stays null.
    """
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            if not found.is_valid:
                out.append(None)
                continue
            place, length = (found.values.field(c).to_numpy() for c in ("place", "length"))
            change = np.zeros((place + length).max() + 1, np.int64)
            np.add.at(change, place, 1)
            np.add.at(change, place + length, -1)
            words = len(word_spans(text.as_py().encode())[0])
            gone = np.zeros(words, bool)
            gone[:len(change) - 1] = np.cumsum(change)[:-1] > 0
            out.append(dict(zip(("text", "removed"), cut_words(text.as_py(), gone))))
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.int32()))]))

    spans = repeated_words(docs, min_words).select(F.col("doc_id").alias("of_id"), "text_crc32", "spans")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"),
                       F.crc32(F.col("text").cast("binary")).alias("own_crc32"))
    joined = rows.join(spans, (F.col("own_id") == F.col("of_id")) & (F.col("own_crc32") == F.col("text_crc32")), "left")
    rest = F.arrow_udf(cut, "text string, removed array<int>")(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans")
    done = joined.select("row", rest.alias("rest"))
    text = F.when(F.col("rest").isNull(), F.col("row.text")).otherwise(F.col("rest.text"))
    gone = F.coalesce("rest.removed", F.array().cast("array<int>"))
    return done.select(F.col("row").withField("text", text).withField("removed_lines", gone).alias("row")).select("row.*")
