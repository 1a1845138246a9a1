"""Numbered lines of text files that are cut into many splits; all lines are made up."""

from __future__ import annotations

import os
import random

import pytest

from quarry import jobs
from quarry.operators import raw_files
from quarry.sources import text

LOG = "10.0.0.1 - - [14/Mar/2016:10:00:00 +0000] 'GET /api/customer/{}/data/a HTTP/1.1' 200 {}"


def _write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(content)


@pytest.mark.parametrize("sent", [200_000, 0])
def test_splits_keep_every_line_and_number(spark, scratch, monkeypatch, sent):
    monkeypatch.setattr(text, "SPLITS_SENT", sent)
    numbers = random.Random(1)
    lines = ["".join(numbers.choices("ab é\t\f\r🙂", k=numbers.randrange(40))) for _ in range(500)] + ["long " * 400, "", "last"]
    _write(f"{scratch}/a/big one+.txt", "\n".join(lines))
    _write(f"{scratch}/b/ended.txt", "x\n\n")
    _write(f"{scratch}/b/empty.txt", "")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701b")
    try:
        read = text.read_text_lines(spark, scratch)
        assert read.rdd.getNumPartitions() > 10
        found = sorted(map(tuple, read.collect()))
        assert sorted(map(tuple, text.read_text_lines(spark, f"file://{scratch}", "b/*").collect())) == found[-2:]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert found == [("a/big one+.txt", i, line) for i, line in enumerate(lines, 1)] + [("b/ended.txt", 1, "x"), ("b/ended.txt", 2, "")]


def test_file_names_are_worked_out_before_the_lines_are_read(spark, scratch):
    _write(f"{scratch}/a b/50%2B+é.txt", "x\nx\n")
    read = text.read_text_lines(spark, scratch)
    assert sorted(map(tuple, read.collect())) == [("a b/50%2B+é.txt", 1, "x"), ("a b/50%2B+é.txt", 2, "x")]
    assert "UrlCodec" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_reports_from_raw_files(spark, scratch):
    _write(f"{scratch}/logs/w 1/access.log-20160314", "\n".join([LOG.format(7, 5), LOG.format(7, 6), LOG.format(9, 1), "cut off", ""]))
    _write(f"{scratch}/matches/top/season2012.csv", "1,A,B,2,0,10\n2,B,A,w/o,0,1\n3,B,A,1,1,5\n")
    _write(f"{scratch}/workouts/run.jsonl", '{"sportType":"run","maxHR":180}\n{"sportType":"run","maxHR":190}\n{"sportType":\n')
    customers = spark.createDataFrame([(7, "A", None, None)], "custId long, name string, streetAddr string, postOffic string")
    customers.write.parquet(f"{scratch}/customers.parquet")
    for _ in range(2):
        jobs.JOBS["raw-file-reports"](spark, scratch, f"{scratch}/out")
    found = sorted(map(tuple, raw_files.read_reports(spark, f"{scratch}/out").collect()), key=repr)
    season = "top/season2012.csv"
    assert found == [("billing", None, "7", 11), ("league", season, "A", 4), ("league", season, "B", 1), ("workouts", None, "run", 190)]
    aside = {r: [x.line_no for x in spark.read.parquet(f"{scratch}/out/quarantine/{r}").collect()] for r in ("billing", "league", "workouts")}
    assert aside == {"billing": [4], "league": [2], "workouts": [3]}
