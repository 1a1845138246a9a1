"""Streaming jobs stopped and restarted over files written here; text files read back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import corpus, league, weblog
from quarry.sources.text import read_text_lines, write_text_files
from quarry.streaming import jobs

LINE = "10.0.0.{c} - - [14/Mar/2016:{h:02d}:00:00 +0000] 'GET /api/customer/{cust}/data/x HTTP/1.1' 200 {size}"


def _log_rows(start, stop):
    # Made-up access-log lines for the stream tests.
    return [
        ("web-20160314", i, LINE.format(c=i % 3, h=i % 24, cust=1 + i % 4, size=i * 10)) for i in range(start, stop)
    ]


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)


def test_billing_stream_survives_restart_and_redelivery(spark, scratch):
    schema = "log_file string, line_no bigint, line string"
    source, ckpt, sink = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/sink"
    customers = spark.createDataFrame([(1,), (2,), (3,)], "custId bigint")
    _write(spark, _log_rows(0, 40), schema, f"{source}/w0")
    jobs.start_billing(spark, f"{source}/*", customers, ckpt, sink).awaitTermination()
    _write(spark, _log_rows(40, 80), schema, f"{source}/w1")
    _write(spark, _log_rows(20, 40), schema, f"{source}/w0-again")
    jobs.start_billing(spark, f"{source}/*", customers, ckpt, sink).awaitTermination()
    got = {r["custId"]: r["bytes"] for r in jobs.read_latest(spark, sink, ["custId"]).collect()}
    batch_df = spark.createDataFrame(_log_rows(0, 80), schema)
    want = {r["custId"]: r["bytes"] for r in weblog.billing(weblog.usage_lines(batch_df), customers).collect()}
    assert got == want and set(got) == {1, 2, 3}


def test_word_count_and_league_streams_match_batch(spark, scratch):
    lines = [("a.txt", i, f"w{i % 5} common  w{i % 2}") for i in range(1, 61)]
    schema = "file string, line_no bigint, line string"
    _write(spark, lines[:30], schema, f"{scratch}/words/src/a")
    jobs.start_word_counts(spark, f"{scratch}/words/src/*", f"{scratch}/words/ck", f"{scratch}/words/sink").awaitTermination()
    _write(spark, lines[30:], schema, f"{scratch}/words/src/b")
    jobs.start_word_counts(spark, f"{scratch}/words/src/*", f"{scratch}/words/ck", f"{scratch}/words/sink").awaitTermination()
    got = {r["word"]: r["n"] for r in jobs.read_latest(spark, f"{scratch}/words/sink", ["word"]).collect()}
    want = {r["word"]: r["n"] for r in corpus.word_frequencies(spark.createDataFrame(lines, schema)).collect()}
    assert got == want

    # A later-arriving line with a smaller line number replaces the match counted first.
    first = [("s.csv", 5, "1,A,B,0,3,10"), ("s.csv", 6, "2,B,C,1,1,10")]
    second = [("s.csv", 2, "1,A,B,2,0,10"), ("s.csv", 6, "2,B,C,1,1,10")]
    base = f"{scratch}/league"
    _write(spark, first, schema, f"{base}/src/a")

    def start():
        return jobs.start_league_table(spark, f"{base}/src/*", f"{base}/ck", f"{base}/matches", f"{base}/table")

    start().awaitTermination()
    _write(spark, second, schema, f"{base}/src/b")
    start().awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_league_table(spark, f"{base}/table").collect())
    batch = league.league_table(league.read_matches(spark.createDataFrame(first + second, schema)))
    assert got == sorted(tuple(r) for r in batch.select("file", "team", "points").collect())
    assert ("s.csv", "A", 3) in got


def test_text_files_round_trip(spark, scratch):
    lines = ["first", "", "  spaced  ", "tab\there", "form\ffeed", "last"]
    root = os.path.join(scratch, "docs")
    os.makedirs(os.path.join(root, "articles"))
    with open(os.path.join(root, "articles", "one.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    with open(os.path.join(root, "articles", "two.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("no final newline")
    got = read_text_lines(spark, root, "articles/*.txt").orderBy("file", "line_no").collect()
    assert [(r["file"], r["line_no"], r["line"]) for r in got] == [
        ("articles/one.txt", i + 1, line) for i, line in enumerate(lines)
    ] + [("articles/two.txt", 1, "no final newline")]
    out = os.path.join(scratch, "out")
    write_text_files(spark.createDataFrame(got).where(F.col("file") == "articles/one.txt"), out)
    written = [p for p in os.listdir(out) if p.startswith("file=")]
    assert len(written) == 1
