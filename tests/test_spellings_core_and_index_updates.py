"""Club spellings, the link graph's core, index updates, file names and quarantined lines, on rows made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import clubs, graph, league, search
from quarry.sources.text import read_text_lines
from quarry.streaming import jobs


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_closest_club_equals_comparing_with_every_club(spark, monkeypatch):
    monkeypatch.setattr(clubs, "CLUBS_PER_BLOCK", 2)
    listed = ["Ålesund", "Real Oak", "North_End", "South_End", "Ab", "Aa"]
    written = ["ålesund", "RealOak", "Mouth_End", "Ac", "x" * 40, "Aa", ""]
    lines = "file string, line_no bigint, line string"
    club_lines = spark.createDataFrame([("c", i, c) for i, c in enumerate(listed)], lines)
    players = spark.createDataFrame([("p", i, f"player {i},{c}") for i, c in enumerate(written)] + [("p", 99, "no club")], lines)
    found = {r.club: (r.distance, r.closest) for r in clubs.club_mismatches(players, club_lines).collect()}
    assert found == {w: min((_distance(w.lower(), c.lower()), c) for c in listed) for w in written if w not in listed}
    unlisted = clubs.club_mismatches(players, club_lines.limit(0)).collect()
    assert len(unlisted) == len(written) and all(r.closest is None and r.distance is None for r in unlisted)


def test_spellings_are_compared_in_as_many_tasks_as_the_work_needs(spark, monkeypatch):
    monkeypatch.setattr(clubs, "CLUBS_PER_BLOCK", 10)
    names = spark.range(200).select(F.concat(F.lit("club "), F.md5(F.col("id").cast("string"))).alias("club"))
    found = clubs.closest_clubs(names, names.select(F.upper("club").alias("club")))
    assert found.where("distance = 0 and closest = upper(club)").count() == 200
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_link_core_peels_round_by_round(spark):
    rows = [("a", ["b"]), ("b", ["c", "c", None]), ("c", ["a", "d"]), ("d", ["e"]), ("e", []), ("s", ["t"]), ("t", ["t", "a"]), ("n", None), ("a", ["b"])]
    pages, core = graph.link_core(spark.createDataFrame(rows, "page string, links array<string>"))
    rounds = {r.page: r.removed_round for r in pages.collect()}
    assert rounds == {"a": None, "b": None, "c": None, "t": None, "d": 2, "e": 1, "s": 1, "n": 1}
    assert sorted(map(tuple, core.collect())) == [("a", "b"), ("b", "c"), ("b", "c"), ("c", "a"), ("t", "a"), ("t", "t")]


def test_link_core_rounds_store_no_page_names(spark, monkeypatch):
    stored, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: stored.append(df.columns) or checkpoint(df, *a))
    chain = [(f"page {i}", [f"page {i + 1}"]) for i in range(12)] + [("x", ["y"]), ("y", ["x"])]
    pages, core = graph.link_core(spark.createDataFrame(chain, "page string, links array<string>"))
    assert {r.page: r.removed_round for r in pages.collect()} == {f"page {i}": min(i, 12 - i) + 1 for i in range(13)} | {"x": None, "y": None}
    assert sorted(map(tuple, core.collect())) == [("x", "y"), ("y", "x")]
    assert sum("page" in columns for columns in stored) == 2  # numbering the pages and naming them again


def test_large_deliveries_are_indexed_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "TEXT_PER_TASK", 100)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.md5(F.col("id").cast("string"))).alias("text"))
    search.merge_delivery(scratch, 1, docs)
    assert len(spark.read.parquet(f"{scratch}/postings").inputFiles()) > 50
    assert search.current_postings(spark, scratch).count() == 400


def test_merged_deliveries_equal_a_new_index(spark, scratch):
    index, schema = os.path.join(scratch, "index"), "doc_id bigint, text string"
    search.merge_delivery(index, 1, spark.createDataFrame([(1, "old words"), (2, "stays here"), (3, "goes away"), (4, None)], schema))
    second = spark.createDataFrame([(1, "new new words"), (5, "fresh")], schema)
    gone = spark.createDataFrame([(3,)], "doc_id bigint")
    for _ in range(2):
        search.merge_delivery(index, 2, second, removed=gone)
        found = {tuple(r) for r in search.current_postings(spark, index).collect()}
        assert found == {("new", 1, 2), ("words", 1, 1), ("stays", 2, 1), ("here", 2, 1), ("fresh", 5, 1)}
        assert search.current_postings(spark, index).count() == len(found)


def test_file_names_are_kept_as_they_are(spark, scratch):
    for name in ("a+b.txt", "a b%.txt"):
        with open(os.path.join(scratch, name), "w") as file:
            file.write("one\n\ntwo\n")
    found = sorted(map(tuple, read_text_lines(spark, scratch, "*.txt").collect()))
    assert found == [(name, i, line) for name in ("a b%.txt", "a+b.txt") for i, line in enumerate(["one", "", "two"], 1)]


def test_streamed_match_lines_that_cannot_be_read_are_set_aside(spark, scratch):
    rows = [("s.csv", 1, "1,A,B,2,0,10"), ("s.csv", 2, ""), ("s.csv", 3, "2,A,B,w/o,0"), ("s.csv", 3, "2,A,B,w/o,0")]
    lines = spark.createDataFrame(rows, jobs.LINE_SCHEMA)
    for _ in range(2):  # the same lines arrive twice
        lines.write.mode("append").parquet(f"{scratch}/source")
        jobs.start_bad_match_lines(spark, f"{scratch}/source", f"{scratch}/progress", f"{scratch}/bad", state_partitions=2).awaitTermination()
    found = sorted(map(tuple, spark.read.parquet(f"{scratch}/bad").collect()))
    assert found == sorted(map(tuple, league.bad_lines(lines).collect())) and len(found) == 2
