"""The corpus operators against brute force, round trips and odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadcluster.llm import (
    byte_bpe, exact_dedup, language, line_dedup, mixing, neighbours, quality, simhash, token_files, toxicity,
)
from threadcluster.llm.components import components
from threadcluster.llm.pieces import tokenizer_file

PASSAGE = "\n".join(" ".join(f"shared{n}x{w}" for w in range(30)) for n in range(3))
TEXTS = ["one two three four", "one two three four", None, "", "  \n ", "x", "é中😀 <|endoftext|> don't\n\n  stop ",
         "word " * 3000, "a" * 5000, f"first\n{PASSAGE}\nend", f"other start\n{PASSAGE}\nother end", "One two three four"]
SCHEMA = "doc_id long, text string, source string, row string, kept int, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, copies, a repeated row, and columns named like the operators' own."""
    rows = [(n, t, [None, "b", "a"][n % 3], "r", 7, len(t or "")) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "a", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    marks = exact_dedup.mark_copies(docs).collect()
    assert len(marks) == len(TEXTS) + 2
    by_text = {}
    for r in marks:
        by_text.setdefault(r["text_sha256"], []).append(r)
    for digest, group in by_text.items():
        assert sum(r["kept"] for r in group) == 1
        assert {r["group_size"] for r in group} == {len(group)}
        assert {r["keep_id"] for r in group} == {max((r["doc_id"] for r in group if r["doc_id"] is not None), default=None)}
    assert hashlib.sha256(b"").hexdigest() in by_text
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(by_text)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_clashing_chunk_identifiers_get_another_salt(spark):
    few = spark.createDataFrame([(n, f"text {n}") for n in range(8)], "doc_id long, text string")
    assert exact_dedup.verified_salt(few, bits=4) > 0
    assert exact_dedup.mark_copies(few, bits=4).where("group_size > 1").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "node long, other long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 130)}


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_fingerprint_links_equal_brute_force(spark, distance):
    rng = random.Random(distance)
    codes = {rng.getrandbits(64) for _ in range(60)}
    codes |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for c in codes for _ in range(4)}
    codes = sorted(c - (1 << 64) if c >> 63 else c for c in codes)
    links = simhash.link_codes(spark.createDataFrame([(c,) for c in codes], "code long"), distance)
    root = {r["node"]: r["root"] for r in components(links).collect()}
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            low = min(label[b] for b in codes if ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
            changed |= low < label[a]
            label[a] = min(label[a], low)
    assert {c: root.get(c, c) for c in codes} == label


def test_near_duplicates_on_odd_rows(docs, empty):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[2]["fingerprint"] == "0" * 16 and found[2]["component_id"] == found[3]["component_id"] == 2
    assert found[11]["component_id"] == 0  # differs in case only
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_mix_meets_capped_targets(docs, empty):
    rows = mixing.mix_sizes(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets))
    for size, target in targets.items():
        assert target <= 2 * size + 1e-6
        own = [r for r in rows if r["source_size"] == size]
        # Documents stay whole, so half of the one at the cut can be missing or too much.
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=max(r["size"] for r in own) / 2 + 1)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count())).first()[0] == sum(r["taken"] for r in rows)
    assert {r["text"] for r in mixed.collect()} <= {*TEXTS, "no id"}
    assert mixing.mix(empty).count() == 0


def test_targets_equal_plain_water_filling(spark):
    rng = random.Random(4)
    sizes = {f"s{n:02}": rng.choice([10, 100, 5000, 100_000]) for n in range(20)}
    sources = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sizes)}
    want, budget, free = {}, 1.5 * sum(sizes.values()), {*sizes}
    while above := {s for s in free if budget * weight[s] / sum(weight[f] for f in free) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in above}
        free -= above
        budget -= sum(2 * sizes[s] for s in above)
    want |= {s: budget * weight[s] / sum(weight[f] for f in free) for s in free}
    assert {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()} == pytest.approx(want)


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    token_files.write_token_ids(docs, str(tmp_path / "ids"))
    rows = sorted(token_files.read_documents(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    texts, start = ["no id", TEXTS[0], *TEXTS], 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_ids(empty, str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_any_token_is_read_by_its_position(spark, tmp_path, monkeypatch):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("number "), F.col("id") % 100).alias("text"))
    path, coalesce = str(tmp_path / "ids"), "spark.sql.adaptive.coalescePartitions.enabled"
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 2)
    spark.conf.set(coalesce, "false")
    try:
        token_files.write_token_ids(docs, path)
    finally:
        spark.conf.unset(coalesce)
    segments = spark.read.parquet(path).orderBy("part", "segment").collect()
    ids = np.concatenate([token_files.unpack(s["levels"]) for s in segments])
    assert 1 < len({s["part"] for s in segments}) < len(segments)
    for position in (0, len(ids) - 1, *random.Random(1).sample(range(len(ids)), 2)):
        assert token_files.read_token(spark, path, position) == ids[position]
    for position in (-1, len(ids)):
        with pytest.raises(IndexError):
            token_files.read_token(spark, path, position)


def test_packed_tokens_are_addressable():
    ids = np.random.default_rng(0).integers(0, 70_000, 5000).astype("<u4")
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, n) for n in range(5000)] == ids.tolist()


def test_bpe_equals_tiktoken_and_decodes(docs):
    import base64

    import tiktoken

    with open(tokenizer_file(None, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs.where("doc_id is not null"))).collect()
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["token_ids"] == plain.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_repeated_passages_leave_the_later_document(docs, empty):
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert rows[9]["text"] == TEXTS[9] and rows[9]["removed_lines"] == []
    assert rows[10]["text"] == "other start\nother end" and rows[10]["removed_lines"] == [1, 2, 3]
    assert rows[2]["text"] is None and rows[1]["text"] == TEXTS[1]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def _words(name: str, count: int) -> str:
    return " ".join(f"{name}{n}" for n in range(count))


def test_passages_are_cut_within_lines(spark):
    passage = _words("p", 60).replace("p20 ", "p20\n").replace("p40 ", "p40\n")
    texts = [f"{_words('a', 30)} {passage} {_words('b', 30)}",
             f"{_words('c', 30)}\n  c {passage} d\n{_words('d', 30)}",
             f"e {_words('p', 49)} e",
             # The first holder of a part of the passage is not the first holder of the passage.
             f"{_words('f', 9)} {_words('p', 60)}"]
    table = spark.createDataFrame([(n, t) for n, t in enumerate([_words("p", 40), *texts])], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(table).collect()}
    assert rows[1]["text"] == texts[0] and rows[3]["text"] == texts[2]
    assert rows[2]["text"] == f"{_words('c', 30)}\n  c\nd\n{_words('d', 30)}" and rows[2]["removed_lines"] == [2]
    assert rows[4]["text"] == _words("f", 9) and rows[4]["removed_lines"] == []


def test_repeated_blocks_are_found_in_any_order(spark):
    line = {n: _words(f"l{n}x", 30) for n in range(1, 9)}
    texts = ["\n".join(line[n] for n in order) for order in ((1, 2, 3, 4, 7, 8), (7, 8, 5, 1, 2, 3, 1, 2))]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    later = line_dedup.drop_repeated_lines(table).where("doc_id = 1").first()
    assert later["text"] == line[5] and later["removed_lines"] == [0, 1, 3, 4, 5, 6, 7]


def test_repeated_words_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab\u3000") for _ in range(rng.randint(0, 60))) for _ in range(80)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: {w for s in r["spans"] for w in range(s["place"], s["place"] + s["length"])}
             for r in line_dedup.repeated_words(table, 8).collect()}
    seen, want = set(), {}
    for n, words in enumerate(map(str.split, texts)):
        own = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        if gone := {i + k for i, x in enumerate(own) if x in seen for k in range(8)}:
            want[n] = gone
        seen |= {*own}
    assert found == want


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[7] = vectors[3]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [None] * 16)]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5].tolist()
        mine = [r for r in found if r["query_id"] == q]
        assert sorted(r["rank"] for r in mine) == [1, 2, 3, 4, 5]
        assert all(r["score"] == pytest.approx(score[r["vec_id"]]) for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_single_vectors_among_copies_have_neighbours(spark):
    rng = np.random.default_rng(2)
    copied, single = rng.normal(size=(400, 16)), rng.normal(size=(10, 16))
    vectors = np.concatenate([np.repeat(copied, 7, axis=0), single])
    table = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") >= 2800).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(2800, 2810):
        score = unit @ unit[q]
        score[q] = -2
        mine = sorted((r["rank"], r["score"]) for r in found if r["query_id"] == q)
        assert [rank for rank, _ in mine] == [1, 2, 3, 4, 5]
        hits += sum(s >= np.sort(score)[-5] - 1e-9 for _, s in mine)
    assert hits >= 0.9 * 50


def test_held_out_languages(spark, medium_dir, docs):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = language.learn_prototypes(table, ~held)
    found = language.identify(table, *model).join(table.select("doc_id", "lang"), "doc_id").where(held & F.col("lang").isNotNull())
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, *model).collect()}[2] == language.UNKNOWN


def test_quality_is_learned_from_all_lines(spark):
    clean, junk = "A plain sentence with several words in it.", "$$ 000 ### 111 @@@ 222"
    texts = ["\n".join([clean] * 45 + [clean if n % 2 else junk] * 60) for n in range(40)]
    table = spark.createDataFrame([(n, t, n % 2) for n, t in enumerate(texts)], "doc_id long, text string, quality int")
    field = quality.learn_field(table.drop("quality"), table.drop("text"), F.lit(True))
    bad, good = field.scores(texts[:2])
    assert bad < 0.3 < 0.7 < good


@pytest.mark.parametrize("label, least", [("quality", 0.95), ("toxic", 0.95)])
def test_held_out_labels(spark, medium_dir, docs, empty, label, least):
    table, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    learn, score = {"quality": (quality.learn_field, quality.score_quality),
                    "toxic": (toxicity.learn_words, toxicity.score_toxicity)}[label]
    model = learn(table, labels, ~held)
    found = score(table, model).join(labels, "doc_id").where(held & F.col(label).isNotNull())
    assert found.where((F.col("score") >= 0.3).cast("int") == F.col(label)).count() >= least * found.count()
    assert score(docs, model).where("score between 0 and 1").count() == docs.count()
    assert score(empty, model).count() == 0
    untrained = learn(table, labels.limit(0), ~held)
    assert score(docs, untrained).where("score between 0 and 1").count() == docs.count()


def test_every_learned_insult_counts(spark):
    """150 made-up insults, far more than a text holds, whole or broken by a space or a mark."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(400)]
    insults = ["".join(rng.choices("bcdfghjklmpquvwxyz", k=8)) for _ in range(150)]
    rows = []
    for n in range(1500):
        words = rng.choices(plain, k=20)
        if n % 3 == 0:
            words[3:12:2] = rng.sample(insults, 5)
        rows.append((n, " ".join(words), int(n % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn_words(table.drop("toxic"), table.drop("text"), F.lit(True))
    sentence = " ".join(plain[:4]) + " {} " + " ".join(plain[4:8])
    for change in (lambda w: w, lambda w: f"{w[:3]} {w[3:]}", lambda w: f"{w[:4]}-{w[4:]}"):
        assert machine.scores([sentence.format(change(w)) for w in insults]).min() >= toxicity.THRESHOLD
    assert machine.scores([" ".join(rng.choices(plain, k=20)) for _ in range(200)]).max() < toxicity.THRESHOLD
