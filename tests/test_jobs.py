"""The command-line jobs write their tables and can be rerun."""

from __future__ import annotations

import os

import pytest

from quarry import jobs
from quarry.plans import league as league_plans
from quarry.plans import weblog as weblog_plans


@pytest.fixture(scope="module")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


#: The other job reads folders of text files; see test_text_lines.py.
TABLE_JOBS = sorted(set(jobs.JOBS) - {"raw-file-reports"})


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_runs_twice_with_same_output(spark, smallest, scratch, name):
    jobs.JOBS[name](spark, smallest, scratch)
    first = sorted(os.listdir(scratch))
    jobs.JOBS[name](spark, smallest, scratch)
    assert sorted(os.listdir(scratch)) == first and first


def test_billing_job_writes_query_result(spark, smallest, scratch):
    jobs.log_billing(spark, smallest, scratch)
    written = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/billing").collect())
    assert written == sorted(tuple(r) for r in weblog_plans.log_billing(spark, smallest).collect())


def test_report_lines_one_text_file_per_season(spark, smallest, scratch):
    jobs.league_report_lines(spark, smallest, scratch)
    seasons = {r["file"] for r in league_plans.league_table_job(spark, smallest).select("file").distinct().collect()}
    folders = [d for d in os.listdir(f"{scratch}/standings_text") if d.startswith("file=")]
    assert len(folders) == len(seasons)
    one = os.path.join(scratch, "standings_text", folders[0])
    texts = [f for f in os.listdir(one) if f.endswith(".txt")]
    assert len(texts) == 1
    lines = open(os.path.join(one, texts[0]), encoding="utf-8").read().splitlines()
    points = [int(line.rsplit(",", 1)[1].rstrip(")")) for line in lines]
    assert points == sorted(points, reverse=True)
