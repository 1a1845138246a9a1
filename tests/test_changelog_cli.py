"""The streaming changelog keeps the newest row per key; the job command line runs a job."""

from __future__ import annotations

import os

from quarry import jobs
from quarry.streaming import changelog


def test_changelog_newest_row_per_key_and_replays(spark, scratch):
    sink = os.path.join(scratch, "sink")
    schema = "k string, n bigint"
    changelog.write_batch(spark.createDataFrame([("a", 1), ("b", 5), (None, 7)], schema), 0, sink)
    changelog.write_batch(spark.createDataFrame([("a", 2)], schema), 1, sink)
    changelog.write_batch(spark.createDataFrame([("a", 3), (None, 8)], schema), 2, sink)
    changelog.write_batch(spark.createDataFrame([("a", 3), (None, 8)], schema), 2, sink)
    got = sorted(changelog.latest(spark, sink, ["k"]).collect(), key=lambda r: str(r["k"]))
    assert [(r["k"], r["n"]) for r in got] == [(None, 8), ("a", 3), ("b", 5)]


def test_command_line_runs_a_job(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    jobs.main(["customer-dedup", "--input", os.path.join(data_root, "sf0.001"), "--output", out])
    assert os.path.isdir(os.path.join(out, "customers"))
