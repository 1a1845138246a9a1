"""Corpus operators against brute force and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontaminate, id_files, packing, quality, repeats, secret_scan, simhash, token_counts, tokens, top_k, toxicity
from quarry.session import fresh_dir

_random = random.Random(4)
_SHARED = " ".join(_random.choice(["river", "stone", "é", "lamp", "the"]) for _ in range(60))
#: Invented texts: null, empty, copies, shared passages, a long one, a special token and a made-up credential.
TEXTS = [None, "", _SHARED, _SHARED, _SHARED[:150] + " changed " + _SHARED[150:], "x" * 700, "  two  spaces\n\nİ. <|endoftext|>", "token = abcdef123 " + "0af" * 9, _SHARED * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def _ids(tokenizer, end):
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for i, t in enumerate(TEXTS)}


def test_packed_pieces_rebuild_every_document(docs, empty):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    pieces = sorted(packing.pack(docs, path, 1, 64).collect(), key=lambda p: (p.sequence_id, p.offset))
    at, found = 0, {i: b"" for i in range(len(TEXTS))}
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == at
        at += p.length
        found[p.doc_id] += bytes(p.ids)
    assert found == {i: ids.tobytes() for i, ids in _ids(tokenizer, 1).items()}
    assert packing.pack(empty, path).count() == 0


def test_id_files_round_trip(spark, docs, empty):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    folder, start = fresh_dir(spark, "ids"), 0
    id_files.write_id_files(docs, path, folder, 2)
    rows = {r.doc_id: r for r in id_files.read_id_files(spark, folder).collect()}
    for i, ids in _ids(tokenizer, 2).items():
        assert (rows[i].start, rows[i].n_tokens, zlib.crc32(bytes(rows[i].ids))) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_counts_equal_the_tokenizer(docs):
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counts == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    labels = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (rows[a].fingerprint ^ rows[b].fingerprint).bit_count() <= 3 or rows[a].fingerprint == rows[b].fingerprint:
                    labels[a] = labels[b] = min(labels[a], labels[b])
    assert {i: r.component_id for i, r in rows.items()} == labels
    assert simhash.near_duplicates(empty).count() == 0


def _without_repeats(texts):
    seen, out = set(), []
    for data in ((t or "").encode() for t in texts):
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        out.append(bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_passages_equal_brute_force(docs, empty):
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert kept == dict(enumerate(_without_repeats(TEXTS)))
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("group_texts", [1, 7, 1000])
def test_passage_shared_by_more_texts_than_are_held(spark, group_texts):
    numbers = random.Random(6)
    texts = [f"{numbers.random()} " * numbers.randrange(1, 9) + _SHARED[i % 5 :] + f" {numbers.random()}" * 5 for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, group_texts=group_texts).collect()}
    assert kept == dict(enumerate(_without_repeats(texts)))


def test_benchmark_passages(spark, docs):
    words = _SHARED.split()
    items = spark.createDataFrame([(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words[5:25]))), (2, "two spaces"), (3, None), (4, "")], "item_id int, text string")
    rows = {r.doc_id: r for r in decontaminate.find_passages(docs, items).collect()}
    assert rows[0].n_words == rows[0].n_hit == 0
    assert (rows[2].n_hit, rows[2].items, rows[2].spans) == (20, ["1"], [5, 25])
    assert (rows[6].n_hit, rows[6].items) == (2, ["2"])
    assert rows[5].n_hit == 0


def test_items_without_an_id_are_found_but_not_named(spark, docs):
    items = spark.createDataFrame([(None, " ".join(_SHARED.split()[5:25])), (None, "two spaces"), (7, "two spaces")], "item_id int, text string")
    rows = {r.doc_id: r for r in decontaminate.find_passages(docs, items).collect()}
    assert (rows[2].n_hit, rows[2].items) == (20, []) and (rows[6].n_hit, rows[6].items) == (2, ["7"])


def test_every_letter_gets_the_ids_of_the_tokenizer():
    """Each character alone, before punctuation and inside a word; the texts are made up."""
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    letters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and c not in range(0x20000, 0x110000 - 256)]
    texts = [f"{c} {c}. a{c}b, {c}|" for c in letters]
    for start in range(0, len(texts), 20_000):
        part = texts[start : start + 20_000]
        ids, bounds = encoder.encode(pa.array(part), 2)
        expected = [e.ids for e in tokenizer.encode_batch(part, add_special_tokens=False)]
        found = [ids[a : b - 1].tolist() for a, b in zip(bounds, bounds[1:])]
        assert not [hex(ord(letters[start + i])) for i, (x, y) in enumerate(zip(found, expected)) if x != y]


def test_secrets_are_found_once_and_masked(spark, docs):
    ledger = fresh_dir(spark, "ledger")
    rows = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.find_secrets(docs, ledger).collect()}
    assert rows.pop(7) == [("assign", 0, 17), ("hex", 18, 45)] and not any(rows.values())
    scanned = spark.read.parquet(ledger).count()
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, ledger).collect()}
    assert spark.read.parquet(ledger).count() == scanned == len({t or "" for t in TEXTS})
    assert masked == dict(enumerate(TEXTS)) | {7: "[removed] [removed]"}


def test_search_equals_all_products(spark):
    random = np.random.default_rng(1)
    vectors = [(i, random.normal(0, 0.2, 8).tolist()) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)) for r in df.where("vec_id < 301").collect()}
    for query in (0, 100, 200, 300):
        expected = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        found = top_k.search(df, F.col("vec_id") == query).orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in found] == expected


def test_search_over_many_blocks_broadcasts_no_queries(spark, monkeypatch):
    """A block's copy of the queries must reach it by a shuffle: together the copies outgrow the driver."""
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    vectors = {i: np.random.default_rng(i).normal(0, 0.2, 8).tolist() for i in range(400)}
    whole = np.floor(1024 * np.float32([vectors[i] for i in range(400)]).astype(float))
    found = top_k.search(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    best = {(r.query_id, r["rank"]): (-r.score, r.vec_id) for r in found.collect()}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    for query in range(0, 400, 20):
        expected = sorted((-int(whole[query] @ whole[i]), i) for i in range(400) if i != query)[:10]
        assert [best[query, rank] for rank in range(1, 11)] == expected


@pytest.mark.parametrize("score, column", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_scores_without_labels(spark, docs, score, column):
    labels = spark.createDataFrame([], f"doc_id long, {column} int")
    assert {r.score for r in score(docs, labels).collect()} <= {0.0, 0.5}


def test_quality_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.9 * len(scored)


def test_toxicity_learns_from_long_texts(spark):
    """Invented texts of 9,000 characters or more; the toxic ones hold one made-up insult at any place."""
    numbers, rows = random.Random(5), []
    for i in range(160):
        words = numbers.choices(["river", "stone", "lamp", "garden", "winter", "paper", "window", "music"], k=1_600 + 10 * i)
        if i % 2:
            words[(at := numbers.randrange(len(words))) : at + 3] = ["you", "zorbling", "grubnik"]
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id < 120").drop("text")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(120, 160))


def test_toxicity_training_is_bounded_and_covers_the_text():
    text = " ".join(f"w{i}" for i in range(50_000))
    owner, parts = toxicity.teaching_parts(pa.array(["a b", "", text]), np.zeros(toxicity.RUN_VECTORS))
    taken = [p.split() for p in parts.to_pylist()[1:]]
    assert owner[0] == 0 and parts[0].as_py() == "a b" and set(owner[1:]) == {2}
    assert taken[0][0] == "w0" and taken[-1][-1] == "w49999"
    assert sum(map(len, taken)) <= toxicity.TRAINING_WINDOWS * toxicity.WINDOW
