"""Token ids of a corpus in files that give any token without decoding a block.

The files are a Parquet table of segments.  A segment holds the ids of
consecutive documents as directly addressable codes: the lowest byte of every
id forms the first level; a bitmap marks the ids that continue, and their next
bytes form the second level, and so on.  A rank directory counts the marks
before each run of 512, so the place of an id in the next level, and with it
the id itself, is found in constant time.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadcluster.llm.pieces import PieceEncoder, tokenizer_file
from threadcluster.llm.rows import text_or_empty

END_ID = 2
SEGMENT_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000  # a worker process remembers so many, then starts afresh
_RUN = 512  # bits for each entry of a rank directory

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SCHEMA = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                     ("ends", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                     ("start_in_part", pa.int64()), ("levels", pa.list_(_LEVEL))])
_DDL = ("part int, segment int, doc_ids array<long>, ends array<long>, n_tokens long, start_in_part long, "
        "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids (unsigned 32-bit)."""
    levels = []
    while len(ids):
        more = ids > 0xFF
        marks = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), _RUN), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": marks.tobytes(), "ranks": ranks.tobytes()})
        ids = ids[more] >> 8
    return levels


def token_at(levels: list, place: int) -> int:
    """One id by its place in the segment, touching one bitmap run per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        run = place // _RUN
        bits = int.from_bytes(level["more"][run * _RUN // 8:place // 8 + 1], "little")
        before = bits & ((1 << (place - run * _RUN)) - 1)
        place = int(np.frombuffer(level["ranks"], "<u4", 1, 4 * run)[0]) + before.bit_count()
    return value


def unpack(levels: list) -> np.ndarray:
    """All ids of a segment as little-endian unsigned 32-bit integers."""
    values = None
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        if values is not None:
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little")
            chunks[more.astype(bool)] |= values << 8
        values = chunks
    return np.zeros(0, "<u4") if values is None else values


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode_new(pieces: list[bytes]) -> list[bytes]:
        each = (tokenizer.encode(p.decode(), add_special_tokens=False).ids for p in pieces)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in each]

    return PieceEncoder(encode_new, CACHED_PIECES)


def write_token_ids(docs: DataFrame, path: str, tokenizer_dir: str | None = None,
                    tokenizer_name: str = "byte_bpe_50k.json", end_id: int = END_ID) -> None:
    """Encode every text and write the ids at ``path`` in ascending ``doc_id`` order.

    ``end_id`` closes every document.  A null text is empty; rows with a null
    ``doc_id`` come first, and rows that repeat a ``doc_id`` follow each other.
    A segment ends with the document that fills it, so a very long text makes a
    long segment.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file(tokenizer_dir, tokenizer_name))
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        ids, held = [], []
        for batch in batches:
            texts = batch["text"]
            for row in range(0, len(texts), 512):
                held += batch["doc_id"][row:row + 512].to_pylist()
                found, ends = encoder.encode(texts[row:row + 512])
                ids += [found[a:b].tobytes() + end for a, b in pairwise(ends.tolist())]
                size = sum(map(len, ids)) // 4
                if size >= SEGMENT_TOKENS:
                    yield _segment(part, segment, start, held, ids)
                    segment, start, ids, held = segment + 1, start + size, [], []
        if held:
            yield _segment(part, segment, start, held, ids)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, _DDL).write.parquet(path)


def _segment(part: int, segment: int, start: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(i) // 4 for i in ids])
    return pa.RecordBatch.from_pylist([{
        "part": part, "segment": segment, "doc_ids": doc_ids, "ends": ends.tolist(), "n_tokens": int(ends[-1]),
        "start_in_part": start, "levels": pack(np.frombuffer(b"".join(ids), "<u4"))}], _SCHEMA)


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``part_start``, the number of ids in all parts before.

    Parts hold ascending ranges of ``doc_id``, one for each task that wrote, so
    this table is as short as the list of those tasks.
    """
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ends = np.asarray(batch["ends"][row].as_py(), np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(batch["levels"][row].as_py()).data.cast("B")
                checks = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(starts + batch["start"][row].as_py()),
                     pa.array(ends - starts), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = spark.read.parquet(path).join(F.broadcast(part_starts(spark, path)), "part")
    return (segments.select("doc_ids", "ends", "levels", (F.col("part_start") + F.col("start_in_part")).alias("start"))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position (from 0) of the whole corpus, with only its segment read and nothing unpacked.

    An :class:`IndexError` tells that the corpus has no such position.
    """
    part = part_starts(spark, path).where(F.col("part_start") <= position).orderBy(F.desc("part")).first()
    place = -1 if part is None or position < 0 else position - part["part_start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [token_at(levels.as_py(), place - start.as_py())
                     for start, levels in zip(batch["start_in_part"], batch["levels"])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["token_id"])

    inside = (F.col("start_in_part") <= place) & (F.col("start_in_part") + F.col("n_tokens") > place)
    segment = spark.read.parquet(path).where(inside & (F.col("part") == (part["part"] if part else -1)))
    found = segment.select("start_in_part", "levels").mapInArrow(run, "token_id long").first()
    if found is None:
        raise IndexError(f"no token at position {position}")
    return found["token_id"]
