"""Search indexes and page ranks that are kept current, click depths and ranked search, on made-up data."""

from __future__ import annotations

import math
import random

import numpy as np

from quarry.operators import graph, search

PAGES = "page string, links array<string>"


def _exact_ranks(crawl, damping=0.85):
    links = {p: [x for x in to or [] if x is not None] for p, to in crawl}
    names = sorted(set(links) | {x for to in links.values() for x in to})
    place = {p: i for i, p in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for p, to in links.items():
        for x in to:
            flow[place[x], place[p]] += damping / len(to)
    ranks = np.linalg.solve(np.eye(len(names)) - flow, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, ranks))


def test_updated_ranks_equal_ranking_from_scratch(spark, scratch):
    numbers = random.Random(2)
    pages = [f"p{i}" for i in range(60)]
    old = [(p, numbers.choices(pages[:50], k=numbers.randrange(6)) + [None] * (i % 9 == 0)) for i, p in enumerate(pages[:40])] + [("gone", ["p1", "lost"]), ("p41", None)]
    new = [(p, to if i % 7 else numbers.choices(pages, k=3)) for i, (p, to) in enumerate(old) if p != "gone"] + [("new", ["new", "p0"])]
    store = graph.RankStore(spark, scratch)
    store.update(spark.createDataFrame(old + old[:2], PAGES), 1)
    store.update(spark.createDataFrame(new, PAGES), 2, previous=1)
    for version, crawl in ((1, old), (2, new)):
        found, exact = {r.page: r["rank"] for r in store.ranks(version).collect()}, _exact_ranks(crawl)
        assert found.keys() == exact.keys()
        assert max(abs(found[p] / exact[p] - 1) for p in exact) < 1e-6


def test_click_depth(spark):
    chain = [(f"c{i}", [f"c{i + 1}", "c0", None]) for i in range(11)]
    df = spark.createDataFrame(chain + [("c2", ["c9", "c9"]), ("alone", ["c0"]), ("x", None)][1:] + [("c4", chain[4][1])], PAGES)
    found = {r.page: r.clicks for r in graph.click_depth(df, "c0").collect()}
    assert found == {f"c{i}": i for i in range(12)} | {"alone": None, "x": None}
    assert {r.clicks for r in graph.click_depth(df, "nowhere").collect()} == {None}


def test_phrases_in_a_merged_and_a_compacted_index(spark, scratch):
    schema = "doc_id long, text string"
    first = spark.createDataFrame([(1, "the the the end"), (2, "old the end"), (3, "the end of"), (4, None)], schema)
    second = spark.createDataFrame([(2, "The end. of the end"), (5, "end the")], schema)
    index, copy = f"{scratch}/index", f"{scratch}/copy"
    search.merge_delivery(index, 1, first)
    for _ in range(2):
        search.merge_delivery(index, 2, second, removed=first.where("doc_id = 3"))
    search.compact_index(spark, index, copy)
    search.merge_delivery(copy, 1, first)  # an old delivery that comes again
    assert spark.read.parquet(f"{copy}/postings").where("term = 'old'").count() == 1
    for place in (index, copy):
        found = sorted(map(tuple, search.search_phrases(spark, place, ["the the", "the end", "the end of the", "old"]).collect()))
        assert found == [("the end", 1, 2), ("the end", 2, 0), ("the end", 2, 3), ("the end of the", 2, 0), ("the the", 1, 0), ("the the", 1, 1)]


def test_ranked_search_equals_scoring_every_document(spark):
    numbers = random.Random(3)
    texts = [" ".join(numbers.choices(["Data", "the", "more", "rare,", "café"], [5, 9, 3, 1, 1], k=numbers.randrange(9))) for _ in range(80)] + [None]
    docs = [(i, None if t is None else t.lower().replace(",", "").split(" ")) for i, t in enumerate(texts)]
    docs = [(i, t) for i, t in docs if t is not None]
    expected = []
    for query in ("the RARE the", "Café data", "unheard"):
        terms = set(query.lower().split())
        weight = {w: math.log(len(docs) / n) for w in terms if (n := sum(w in t for _, t in docs))}
        scores = sorted((-round(sum(t.count(w) * x for w, x in weight.items()), 6), i) for i, t in docs if terms & set(t))
        expected += [(query, place, i, -score) for place, (score, i) in enumerate(scores[:10], 1)]
    tokens = search.tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = search.ranked_search(tokens, ["the RARE the", "Café data", "unheard"]).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
