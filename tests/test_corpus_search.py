"""Corpus statistics, frequent words and document search on small inputs."""

from __future__ import annotations

import random
from collections import Counter

from quarry.operators import corpus, search


def _article(spark, lines):
    return spark.createDataFrame(
        [("articles/a.txt", i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string"
    )


def test_corpus_report_counts(spark):
    lines = ["", "   ", "DisCoDisCo a", " x  y  ", "disco \f😀", "DisCo"]
    row = corpus.corpus_report(_article(spark, lines)).first().asDict()
    assert row == {"lines": 6, "words": 1 + 0 + 2 + 4 + 2 + 1, "chars": 0 + 3 + 12 + 7 + 9 + 5, "disco": 3, "kept": 4}


def test_corpus_report_on_empty_input(spark):
    empty = spark.createDataFrame([], "file string, line_no bigint, line string")
    assert corpus.corpus_report(empty).first().asDict() == {"lines": 0, "words": 0, "chars": 0, "disco": 0, "kept": 0}


def test_needle_filters_partition_the_lines(spark):
    df = _article(spark, ["DisCo", " DisCo", "DisCo.", "disco", "", "xDisCox"])
    with_ = {r["line_no"] for r in corpus.lines_with(df).collect()}
    without = {r["line_no"] for r in corpus.lines_without(df).collect()}
    assert with_ | without == set(range(1, 7)) and not with_ & without
    assert {r["line_no"] for r in corpus.lines_not_equal(df).collect()} == {2, 3, 4, 5, 6}


def test_word_frequencies_and_top_words(spark):
    df = _article(spark, ["x9 x9 , ,", "", "X9  ,  x9 b a"])
    freq = {r["word"]: r["n"] for r in corpus.word_frequencies(df).collect()}
    assert freq == {"x9": 3, ",": 3, "X9": 1, "b": 1, "a": 1}
    top = [(r["position"], r["word"]) for r in corpus.top_words(df, 3).collect()]
    assert top == [(1, ","), (2, "x9"), (3, "X9")]


def test_frequent_words_bounds(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    lines = []
    for _ in range(1500):
        words = ["hot"] * rng.randint(0, 3) + rng.choices(vocab, k=20) + ["warm"] * rng.randint(0, 1)
        lines.append(" ".join(words))
    df = _article(spark, lines).repartition(4)
    exact = Counter(w for line in lines for w in line.split(" ") if w)
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in corpus.frequent_words(df, share=0.01, slack=0.002).collect()}
    for word, f in exact.items():
        if f >= 0.01 * total:
            assert word in got
        if f < 0.008 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.002 * total


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_term_frequencies_sum_to_token_counts(spark):
    docs = _docs(spark, [(1, "fern moss 7 moss"), (2, None), (3, ""), (4, "A  b")])
    tokens = search.tokenize(docs)
    tf = search.term_frequencies(tokens)
    per_doc = Counter()
    for r in tf.collect():
        per_doc[r["doc_id"]] += r["tf"]
    sizes = {r["doc_id"]: len(r["tokens"]) for r in tokens.collect()}
    assert per_doc == Counter(sizes)
    assert 2 not in sizes and sizes[3] == 1
    index = {r["term"]: [tuple(p) for p in r["postings"]] for r in search.inverted_index(tf).collect()}
    assert index["moss"] == [(1, 2)] and index[""] == [(3, 1), (4, 1)]


def test_searches_agree_with_brute_force(spark):
    docs = [
        (1, "of the of the x of"),
        (2, "the of"),
        (3, "of x the"),
        (4, "nothing here"),
        (5, "THE OF THE"),
        (6, "of"),
    ]
    tokens = search.tokenize(_docs(spark, docs))
    toks = {d: t.lower().split(" ") for d, t in docs}
    two = {r["doc_id"]: (r["tf1"], r["tf2"], r["score"]) for r in search.two_term_search(tokens, "of", "the").collect()}
    want = {}
    for d, ts in toks.items():
        a, b = ts.count("of"), ts.count("the")
        if a and b:
            want[d] = (a, b, a * b)
    assert two == want
    tf = search.term_frequencies(tokens)
    via_index = {r["doc_id"]: (r["tf1"], r["tf2"], r["score"]) for r in search.two_term_search_index(tf, "of", "the").collect()}
    assert via_index == want
    phrase = sorted(tuple(r) for r in search.phrase_search(tokens, "of", "the").collect())
    want_phrase = sorted(
        (d, i) for d, ts in toks.items() for i in range(len(ts) - 1) if ts[i] == "of" and ts[i + 1] == "the"
    )
    assert phrase == want_phrase
    positions = search.token_positions(tokens)
    assert sorted(tuple(r) for r in search.phrase_search_index(positions, "of", "the").collect()) == want_phrase
    first = sorted(tuple(r) for r in search.first_position_search(tokens, "of", "the").collect())
    want_first = sorted(
        (d, i, int(i - ts.index("of") == 1)) for d, ts in toks.items() if "of" in ts for i, t in enumerate(ts) if t == "the"
    )
    assert first == want_first
    assert search.term_lookup(tokens, "The").count() == 0
    assert {r["doc_id"] for r in search.term_lookup(tokens, "nothing").collect()} == {4}


def test_first_position_search_splits_each_text_once(spark):
    docs = [(1, "The of, the.\nof the"), (1, "of the"), (1, "of the"), (None, "of the"), (2, None), (3, ""), (4, "   "), (5, "the the"), (6, "of of"), (7, " of  the ")]
    found = search.first_position_search(search.tokenize(_docs(spark, docs)), "of", "the")
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 0, 0), (1, 1, 1), (1, 1, 1), (1, 2, 1), (1, 4, 0), (7, 3, 0), (None, 1, 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    # The empty token is a term like any other.
    gaps = search.first_position_search(search.tokenize(_docs(spark, docs)), "", "the")
    assert [tuple(r) for r in gaps.collect()] == [(7, 3, 0)]


def test_bigrams_and_duplicates(spark):
    docs = _docs(spark, [(1, "a b a b"), (2, "a b"), (3, "a b"), (4, None), (5, "")])
    bigrams = {(r["first"], r["second"]): r["n"] for r in search.bigram_frequencies(search.tokenize(docs)).collect()}
    assert bigrams == {("a", "b"): 4, ("b", "a"): 1}
    dups = [tuple(r) for r in search.duplicate_texts(docs).collect()]
    assert dups == [(2, 2, 3)]


def test_stored_index_lookup_reads_by_term(spark, scratch):
    docs = _docs(spark, [(i, f"term{i % 7} common") for i in range(200)])
    tf_path, pos_path = search.write_indexes(search.tokenize(docs), scratch, parts=4)
    stored = spark.read.parquet(tf_path)
    hits = search.lookup_postings(stored, "term3")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,term3)]" in plan
    assert sorted(r["doc_id"] for r in hits.collect()) == [i for i in range(200) if i % 7 == 3]
    assert spark.read.parquet(pos_path).count() == 400
