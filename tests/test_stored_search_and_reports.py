"""Stored-index searches, late lines per server, session lengths and field inference, against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import prime_factors
from quarry.operators import graph, search, training
from quarry.plans import weblog


def test_stored_searches_count_products_and_phrases(spark, scratch):
    texts = {1: "a b a b a", 2: "b a", 3: "a a a", 4: "c", 5: None}
    tokens = search.tokenize(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    tf, positions = map(spark.read.parquet, search.write_indexes(tokens, scratch, parts=3))
    pairs = [("a", "b"), ("a", "a"), ("a", "missing")]
    expected = set()
    for doc, text in texts.items():
        words = (text or "").split()
        for w1, w2 in pairs:
            if w1 in words and w2 in words:
                expected.add((w1, w2, doc, words.count(w1) * words.count(w2), sum(p == (w1, w2) for p in zip(words, words[1:]))))
    assert {tuple(r) for r in search.search_stored(tf, positions, pairs).collect()} == expected


def test_reports_add_up_from_their_rows(spark, sf001):
    late = Counter((r["log_file"].split("/")[0], r["ts"].date()) for r in weblog.late_lines(spark, sf001).collect())
    assert {(r["server"], r["day"]): r["late_lines"] for r in weblog.late_lines_by_server(spark, sf001).collect()} == late
    sessions = Counter(int((r["end"] - r["start"]).total_seconds()) // 300 * 5 for r in weblog.client_sessions(spark, sf001).collect())
    assert {r["from_minute"]: r["sessions"] for r in weblog.session_length_histogram(spark, sf001).collect()} == sessions


def test_fields_with_decimals_and_unusual_names(spark):
    # Made-up records.
    lines = [('f', 1, '{"a b": 5.5, "x:y,z": 1}'), ('f', 2, '{"a b": 7, "it\'s": "q"}')]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    fields = training.infer_fields(df)
    assert [name for name, _ in fields] == ["a b", "it's", "x:y,z"]
    rows = {r["line_no"]: r for r in training.records(df, fields).collect()}
    assert float(rows[1]["a b"]) == 5.5 and rows[1]["x:y,z"] == 1 and rows[2]["it's"] == "q"


def test_unconverged_ranks_and_oversized_numbers_are_errors(spark):
    links = spark.createDataFrame([("a", ["b"]), ("b", ["a", "c"]), ("c", ["a"])], "page string, links array<string>")
    with pytest.raises(RuntimeError):
        graph.pagerank_converged(links, tolerance=1e-12, max_rounds=2, rounds_per_check=2)
    with pytest.raises(Exception, match="32-bit"):
        spark.createDataFrame([(2**31,)], "n bigint").select(prime_factors(F.col("n"))).collect()
