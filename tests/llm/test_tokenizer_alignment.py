"""Aligned tokenizers against a plain loop over whole texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadcluster.llm import tokenizer_alignment as alignment
from threadcluster.llm.pieces import tokenizer_file

PARTS = ["a", "the", "Word", " ", "  ", "\n", ";\r", "\r\n", "\t", "　", "é", "😀", "123", "<|endoftext|>", "</s>", "<0x41>", "'s", "\x00"]


@pytest.fixture(scope="module")
def paths():
    return [tokenizer_file(None, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_links(a: bytes, b: bytes) -> list[tuple[int, int]]:
    """All pairs of pieces of ``a`` and ``b`` (lists of bytes) that overlap."""
    spans = []
    for pieces in (a, b):
        ends = np.cumsum([*map(len, pieces)]).tolist()
        spans.append([*zip([0, *ends[:-1]], ends)])
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]


def test_galloping_finds_the_first_end_not_before():
    rng = random.Random(1)
    for _ in range(300):
        last = rng.randint(1, 50)
        short, long = (np.array(sorted({last, *rng.choices(range(1, last + 1), k=rng.randint(0, 30))})) for _ in range(2))
        start = np.array([rng.randint(0, 60) for _ in short])
        assert alignment.gallop(short, long, start).tolist() == np.searchsorted(long, short).tolist()


@pytest.mark.parametrize("block", [4_000_000, 20])
def test_alignment_equals_a_plain_loop(spark, paths, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "a mark ▁ that reads as a space", "the same", "the same", "word " * 3000]
    table = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, a_ids string")
    encoded = alignment.encode_twice(table.repartition(3)).checkpoint()
    counts = alignment.count_links(encoded, paths)
    found = {r["doc_id"]: r for r in alignment.describe_links(encoded, counts, paths).collect()}

    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    a_bytes = alignment.byte_level_tokenizer(paths[0]).tokens
    b_bytes = alignment.piece_tokenizer(paths[1]).tokens
    linked, tokens = {}, {}
    for n, text in enumerate(texts):
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if {b"".join(a_bytes[i] for i in a), b"".join(b_bytes[i] for i in b)} != {f" {text}".encode()}:
            a, b = [], []
        tokens[n] = a, b
        linked[n] = [(a[i], b[j]) for i, j in plain_links([a_bytes[i] for i in a], [b_bytes[i] for i in b])]
    documents = Counter(pair for own in linked.values() for pair in {*own})
    most = {}
    for (a, _), count in documents.items():
        most[a] = max(count, most.get(a, 0))
    assert {(r["a_id"], r["b_id"]): r["documents"] for r in counts.collect()} == documents
    for n, links in linked.items():
        row, (a, b) = found[n], tokens[n]
        assert (row["n_a"], row["n_b"], row["n_links"]) == (len(a), len(b), len(links))
        assert row["count_sum"] == sum(documents[p] for p in links)
        assert row["n_best"] == sum(documents[p] == most[p[0]] for p in links)
        groups = [[[int(i) for i in side.split(",")] for side in g.split("|")] for g in row["groups"].split(";") if g]
        assert len(groups) == row["n_groups"] == len(a) + len(b) - len(links)
        assert ([i for g, _ in groups for i in g], [i for _, g in groups for i in g]) == (a, b)
        assert all(b"".join(a_bytes[i] for i in g) == b"".join(b_bytes[i] for i in h) for g, h in groups)
    assert found[60]["n_a"] == found[61]["n_a"] == found[63]["n_a"] == 0


def test_no_documents(spark, paths):
    encoded = alignment.encode_twice(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.describe_links(encoded, alignment.count_links(encoded, paths), paths).count() == 0
