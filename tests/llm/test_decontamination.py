"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from threadcluster.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_text(rng: random.Random, letters: str, words: int) -> str:
    return "".join(rng.choice(["", ". ", "-", "("]) + "".join(rng.choices(letters, k=rng.randint(1, 3)))
                   + rng.choice([" ", "\n", "! "]) for _ in range(words))


@pytest.mark.parametrize("letters, block", [("ab", 1 << 20), ("aB　é", 400), ("abcdefgh", 1 << 20)])
def test_passages_equal_a_plain_search(spark, letters, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(letters)
    items = [(n % 6, made_up_text(rng, letters, size)) for n, size in enumerate((0, 1, 2, 4, 5, 9, 30, 30))]
    items += [items[-1], (None, made_up_text(rng, letters, 6)), (7, None)]
    texts = [made_up_text(rng, letters, rng.randint(0, 90)) for _ in range(60)]
    texts += [None, "", " -- ", texts[0], f"before {items[6][1].upper()} after", "x " * 5000 + items[7][1]]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = decontamination.find_passages(
        docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), words=4).collect()

    windows = []
    for item, text in items:
        words = plain_words(text)
        size = min(4, len(words))
        windows += [(item, words[n:n + size]) for n in range(len(words) - size + 1) if size]
    assert len(found) == len(texts)
    for row in found:
        words, hit, held = plain_words(texts[row["doc_id"]]), set(), set()
        for item, window in windows:
            for n in range(len(words) - len(window) + 1):
                if words[n:n + len(window)] == window:
                    hit |= {*range(n, n + len(window))}
                    held |= {str(item)} - {"None"}
        assert row["n_words"] == len(words)
        assert [w for s in row["spans"] for w in range(s["first"], s["first"] + s["words"])] == sorted(hit)
        assert row["items"] == sorted(held)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    row = decontamination.find_passages(docs, items.limit(0)).first()
    assert (row["n_words"], row["spans"], row["items"]) == (3, [], [])
