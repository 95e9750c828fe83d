"""The corpus operators applied to the tables of a data folder, one function per job.

Each job takes ``(spark, data_dir)`` and returns a digest of what its operator
made: hashes in place of long texts and token sequences.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadcluster.llm import (
    byte_bpe, decontamination, exact_dedup, language, line_dedup, mixing, neighbours, quality, simhash, token_files,
    tokenizer_alignment, toxicity, vector_codes,
)
from threadcluster.llm.pieces import tokenizer_file
from threadcluster.llm.rows import read_table
from threadcluster.session import new_work_dir


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of ``documents`` written to files in ``doc_id`` order and read back.

    Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` over its ids as
    little-endian 32-bit integers.  The files stay in the shared work folder.
    """
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_ids(read_table(spark, data_dir, "documents"), path)
    return token_files.read_documents(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by target weight takes of each document.

    Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its
    source's) and ``taken``, all in words.
    """
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts.

    Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents")).drop("text_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer.

    Per document: ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest ``doc_id`` that is reachable over such links.
    """
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again.

    Per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by a space) and ``decoded_sha256`` (of the decoded bytes).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` to every fiftieth one, by cosine.

    Columns: ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _remainder(divisor: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents is held out from learning.  Per document:
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, *language.learn_prototypes(docs, _remainder(4) != 2))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from ``labels``.

    A fifth of the documents is held out from learning.  Per document:
    ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    docs = read_table(spark, data_dir, "documents")
    field = quality.learn_field(docs, read_table(spark, data_dir, "labels"), _remainder(5) != 0)
    return quality.score_quality(docs, field).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from ``labels``.

    A quarter of the documents is held out from learning.  Per document:
    ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    docs = read_table(spark, data_dir, "documents")
    machine = toxicity.learn_words(docs, read_table(spark, data_dir, "labels"), _remainder(4) != 2)
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the passages that an earlier one holds already.

    Per document: ``doc_id``, the remaining ``text`` and ``removed_lines``, the
    numbers of the lines that went.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of two tokenizers for every document, aligned over their bytes.

    Per document: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, the
    stretches between shared ends; ``n_links`` between overlapping tokens;
    ``n_best`` and ``count_sum``, which weigh the links by how many documents hold
    the same pair linked; and ``groups_sha256``, empty for a document without tokens.
    """
    path = new_work_dir(spark, "token-pairs")
    tokenizer_alignment.encode_twice(read_table(spark, data_dir, "documents")).write.parquet(path)
    encoded = spark.read.parquet(path)
    files = [tokenizer_file(None, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    links = tokenizer_alignment.describe_links(encoded, tokenizer_alignment.count_links(encoded, files), files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return links.withColumn("groups_sha256", digest).drop("groups")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in an item of ``benchmark``.

    Per document: ``doc_id``; ``n_words``; ``n_hit``, the words within a passage
    that an item holds too; ``n_items``, the number of such items;
    ``items_sha256`` over their sorted ids; and ``contaminated``.
    """
    found = decontamination.find_passages(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` as 16 code numbers.

    Per vector: ``vec_id``, ``code``, ``error``, ``label_error`` (the errors of its
    label summed) and ``codebooks_sha256`` over all components of all entries.
    """
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return vector_codes.add_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
