"""Corpus operators against plain versions of the same rules, on random texts made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import decontaminate, secret_scan, simhash, token_counts
from quarry.session import fresh_dir

#: Invented fragments: case, separators of several kinds, other scripts, made-up credentials and near misses.
PARTS = ["River", "stone", "é", "LAMP", "the", "a-b", "x1", "日本", "\t", "\n", " ", " ", ".", "Password: ", "api_key=", "TOKEN '= \"", "secret", "=", "'", "abc123/+x", "short", "AKIA" + "Z9" * 9, "AKIAAKIA", "0af9" * 7, "ſecret=abcdef7"]


def _texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    return [None, "", " "] + [draw.choice(["", " "]).join(draw.choices(PARTS, k=draw.randrange(1, 60))) for _ in range(n)]


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(_texts(1, 150))), "doc_id long, text string").repartition(3).persist()


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    found = simhash.near_duplicates(docs, shingle=3, distance=3).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == {i: _fingerprint(t) for i, t in enumerate(_texts(1, 150))}


def test_benchmark_passages(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    draw = random.Random(5)
    cuts = [t[draw.randrange(len(t)) :][: draw.randrange(1, 120)] for t in _texts(1, 40)[3:]]
    items = {f"i{n}": t for n, t in enumerate([*cuts, *_texts(2, 20)])}
    found = decontaminate.find_passages(docs, spark.createDataFrame(list(items.items()), "item_id string, text string"), window=5)
    want = {}
    for doc, text in enumerate(_texts(1, 150)):
        own, hit, named = words(text), set(), set()
        for item, passage in items.items():
            all_words = words(passage)
            for window in {tuple(all_words[i : i + 5]) for i in range(max(len(all_words) - 4, 1))} - {()}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        named.add(item)
        want[doc] = len(own), len(hit), sorted(named)
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found.collect()} == want
    assert sum(hit > 0 for _, hit, _ in want.values()) > 20


def test_secrets(spark, docs):
    kinds = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    want = {}
    for doc, text in enumerate(_texts(1, 150)):
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (rule, group, least)) in enumerate(kinds.items()) for m in rule.finditer(text or "") if len(m[group]) >= least]
        want[doc] = [(kind, start, end) for start, _, kind, end in sorted(spans)]
    found = secret_scan.find_secrets(docs, fresh_dir(spark, "test-ledger")).collect()
    assert {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in found} == want
    assert any(len(spans) > 3 for spans in want.values())


def _count(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


OPERATORS = {
    "fingerprints": lambda spark, docs: simhash.near_duplicates(docs, shingle=3, distance=3),
    "passages": lambda spark, docs: decontaminate.find_passages(docs, docs.select(F.col("doc_id").cast("string").alias("item_id"), "text").where("doc_id < 9"), window=5),
    "secrets": lambda spark, docs: secret_scan.find_secrets(docs, fresh_dir(spark, "test-ledger")),
    "token counts": _count,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_repeated_rows_change_nothing_and_empty_tables_give_none(spark, docs, name):
    few = docs.where("doc_id < 30")
    once = {str(r) for r in OPERATORS[name](spark, few).collect()}
    assert {str(r) for r in OPERATORS[name](spark, few.union(few)).collect()} == once and len(once) == 30
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0
