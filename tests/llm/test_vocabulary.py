"""Common terms and source differences against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def _brute_force(rows, min_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def share(c, t):
            return 1 + 1_000_000_000 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = sum(groups.values(), Counter())
        for source, mine in groups.items():
            pairs = [(-sum(apart(share(mine, t), share(c, t)) for t in kept), s.encode()) for s, c in groups.items() if s != source]
            terms = [(-apart(share(mine, t), share(whole, t)), t.encode()) for t in kept if mine[t] and share(mine, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def _texts():
    numbers = random.Random(8)
    words = ["a", "an", "the", "they", "theme", "themes", "Étage", "étage", "日本語", "日本", "z" * 40, "z" * 41, "İx", "don't", "x1y"]
    rows = [(i, " ".join(numbers.choices(words[i % 3 :], k=numbers.randrange(30))), numbers.choice(["en", "fr"]), f"s{numbers.randrange(4)}") for i in range(120)]
    rows += [(200, None, "en", "quiet"), (201, "the an", None, None), (202, "rare words only", "xx", "s1"), (203, "", "xx", "s2"), rows[0], rows[0]]
    return [(*r, "clash", "clash") for r in rows]


@pytest.mark.parametrize("bits_each, counted, first_prefix", [(16, 3_000_000, 8), (1, 3, 1)])
def test_divergence_equals_plain_counting(spark, monkeypatch, bits_each, counted, first_prefix):
    monkeypatch.setattr(vocabulary, "FIRST_PREFIX", first_prefix)
    monkeypatch.setattr(vocabulary, "BITS_EACH", bits_each)
    monkeypatch.setattr(vocabulary, "COUNTED_AT_ONCE", counted)
    monkeypatch.setattr(vocabulary, "SOURCES_SENT", counted)
    rows = _texts()
    found = vocabulary.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), min_docs=10, top=3)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, 10, 3)


def test_shares_of_very_many_occurrences():
    n, whole = [2, 10**12 + 1, 3 * 10**14], 3 * 10**14 + 7
    assert vocabulary._shares(np.array(n), np.array([whole])).tolist() == [1 + 10**9 * x // whole for x in n]


def test_no_documents_or_no_common_terms(spark):
    df = spark.createDataFrame([(1, "one two", "en", "a", "", ""), (2, "one", "en", "b", "", "")], SCHEMA)
    assert vocabulary.source_divergence(df.limit(0)).count() == 0
    assert sorted(map(tuple, vocabulary.source_divergence(df).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
