"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of the text's shingles.  Two fingerprints are linked if they differ in at most
``max_distance`` bits.

Such a pair agrees in at least ``8 - max_distance`` of its eight byte positions.
The search therefore keeps an inverted index by byte position.  A single byte
has long posting lists, so lists are intersected in advance: one list holds the
fingerprints that agree in several positions at once, chosen so that every pair
with the guaranteed number of equal bytes meets in a list.  Pairs that meet are
tallied by their equal bytes; those that reach the minimum are verified bit by
bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadcluster.llm.components import components
from threadcluster.llm.rows import keep_rows, text_key

HASH_SEED = 42
# Posting lists above this length are compared in pairs of blocks of this length.
BLOCK = 16_384


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; a text with none gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):  # bounds the memory of a very long text
        part = words[start:start + (1 << 16) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and the fingerprint as a signed ``code`` per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(codes.view(np.int64))], ["doc_id", "text_key", "code"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return docs.mapInArrow(run, "doc_id long, text_key long, code long")


def list_positions(max_distance: int) -> list[tuple[int, ...]]:
    """The byte positions that each family of posting lists joins.

    Of ``8 - max_distance`` equal bytes, at least half (rounded up) lie in the
    first or in the last four positions, so all choices of that many positions
    within a half cover every such pair.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7 bits")
    together = (8 - max_distance + 1) // 2
    return [c for half in (range(4), range(4, 8)) for c in combinations(half, together)]


def _linked(groups: np.ndarray, codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked within each run of equal ``groups``.

    Every pair of a run is compared, but a link is returned only if it joins
    two parts that were apart, so a run of n gives fewer than n links.
    """
    ends = np.searchsorted(groups, groups, side="right")
    left = np.arange(len(groups))
    part = np.arange(len(groups))
    kept: list[tuple[int, int]] = []
    for step in range(1, len(groups)):
        left = left[left + step < ends[left]]
        if not len(left):
            break
        a, b = codes[left], codes[left + step]
        differing = a ^ b
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        maybe = equal_bytes >= 8 - max_distance
        near = left[maybe][np.bitwise_count(differing[maybe]) <= max_distance]
        for i in near[part[near] != part[near + step]].tolist():
            x, y = _root(part, i), _root(part, i + step)
            if x != y:
                part[max(x, y)] = min(x, y)
                kept.append((i, i + step))
        if len(near):
            while (part != part[part]).any():
                part = part[part]
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    return codes[pairs[:, 0]], codes[pairs[:, 1]]


def _root(part: np.ndarray, i: int) -> int:
    while part[i] != i:
        i = part[i]
    return i


def link_codes(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(node, other)`` between distinct codes, enough to connect all that are near."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last list of a batch may go on in the next one
        for batch in batches:
            table = pa.Table.from_batches([batch])
            groups, values = table["list"].to_numpy(), table["code"].to_numpy().view(np.uint64)
            if rest is not None:
                groups, values = np.concatenate([rest[0], groups]), np.concatenate([rest[1], values])
            cut = int(np.flatnonzero(groups == groups[-1])[0]) if len(groups) else 0
            rest = groups[cut:], values[cut:]
            yield _as_links(_linked(groups[:cut], values[:cut], max_distance))
        if rest is not None:
            yield _as_links(_linked(*rest, max_distance))

    byte = lambda p: F.shiftright("code", 8 * p).bitwiseAND(F.lit(255))
    keys = []
    for number, positions in enumerate(list_positions(max_distance)):
        key = F.lit(number).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(byte(p))
        keys.append(key)
    postings = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    lists = postings.groupBy(F.col("key").alias("of_key")).count().where("count > 1")
    block = F.pmod(F.xxhash64("code"), F.col("blocks"))
    placed = (postings.join(lists, F.col("key") == F.col("of_key"))
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK))
              .select("key", "code", block.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("facing"))
              .select(F.xxhash64("key", F.least("own", "facing"), F.greatest("own", "facing")).alias("list"), "code"))
    return (placed.repartition("list").sortWithinPartitions("list")
            .mapInArrow(run, "node long, other long").distinct())


def _as_links(pairs: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(p.view(np.int64)) for p in pairs], ["node", "other"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The group of near duplicates of each row of ``docs``.

    Columns: ``doc_id``, ``text_key``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest ``doc_id`` reachable over links, and
    ``component``, the smallest fingerprint code of the group.  Null and
    wordless texts have the fingerprint 0 and are linked like any other.  Rows
    with a null ``doc_id`` take part; a group of such rows alone has a null
    ``component_id``.  An empty table gives an empty result.
    """
    rows = fingerprints(docs, shingle_words).checkpoint()
    codes = rows.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(link_codes(codes.select("code"), max_distance))
    rooted = (codes.join(roots, F.col("code") == F.col("node"), "left")
              .select(F.col("code").alias("of_code"), "first_id", F.coalesce("root", "code").alias("root")))
    lowest = rooted.groupBy(F.col("root").alias("of_root")).agg(F.min("first_id").alias("component_id"))
    named = (rooted.join(lowest, F.col("root") == F.col("of_root"))
             .select("of_code", "component_id", F.col("root").alias("component")).checkpoint())
    return rows.join(named, F.col("code") == F.col("of_code")).select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id",
        "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``."""
    marks = near_duplicates(docs, shingle_words, max_distance)
    # Rows may share a doc_id or have none, so the text key settles which one stays.
    stays = marks.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                                             "text_key")).alias("row"))
    return keep_rows(docs, stays.select("row.doc_id", "row.text_key"))
