"""Approximate queries against exact answers, models against held-out data,
and results that must not depend on how the input is partitioned."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import league, models, weblog, weblog_reports
from quarry.plans import corpus as corpus_plans
from quarry.plans import league as league_plans
from quarry.plans import search as search_plans
from quarry.plans import training as training_plans
from quarry.plans import weblog as weblog_plans
from quarry.sources.tables import read_table


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    exact_rank = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    return any(v == got and abs((i + 1) - exact_rank) <= slack for i, v in enumerate(values))


def test_audience_quantiles_within_rank_error(spark, sf001):
    got = {r["home_team"]: r for r in league_plans.approx_audience_quantiles(spark, sf001).collect()}
    lists = {r["home_team"]: list(r["audiences"]) for r in league_plans.home_audience_lists(spark, sf001).collect()}
    assert set(got) == set(lists)
    for team, values in lists.items():
        assert got[team]["games"] == len(values)
        assert _rank_ok(values, got[team]["p50"], 0.5)
        assert _rank_ok(values, got[team]["p90"], 0.9)


def test_bytes_percentiles_within_rank_error(spark, sf001):
    got = {r["custId"]: r for r in weblog_plans.approx_bytes_percentiles(spark, sf001).collect()}
    known = {r["custId"] for r in read_table(spark, sf001, "customers").select("custId").collect()}
    amounts = defaultdict(list)
    for r in weblog.usage_lines(read_table(spark, sf001, "access_log")).collect():
        if r["custId"] in known:
            amounts[r["custId"]].append(r["amount"])
    assert set(got) == set(amounts)
    for cust, values in amounts.items():
        assert got[cust]["requests"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, got[cust][col], q)


def test_distinct_clients_within_error(spark, sf001):
    got = {r["custId"]: r for r in weblog_plans.approx_distinct_clients_per_customer(spark, sf001).collect()}
    clients, requests = defaultdict(set), defaultdict(int)
    for r in weblog.usage_lines(read_table(spark, sf001, "access_log"), with_client=True).collect():
        clients[r["custId"]].add(r["client"])
        requests[r["custId"]] += 1
    assert set(got) == set(clients)
    for cust, seen in clients.items():
        c = len(seen)
        assert got[cust]["requests"] == requests[cust]
        assert abs(got[cust]["clients_est"] - c) <= max(2, 0.05 * c)


def test_few_clients_are_kept_as_a_list_and_counted_exactly(spark):
    ids = spark.range(20_000).select((F.col("id") % 20).alias("custId"), F.concat(F.lit("10.0."), F.col("id")).alias("client"))
    got = weblog_reports.distinct_clients_per_customer(ids.union(ids)).collect()
    assert [(r["requests"], r["clients_est"]) for r in got] == [(2000, 1000)] * 20


def test_frequent_words_on_articles(spark, sf001):
    exact = {r["word"]: r["n"] for r in corpus_plans.word_frequencies(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in corpus_plans.approx_top_words(spark, sf001).collect()}
    for word, f in exact.items():
        if f >= 0.001 * total:
            assert word in got
        if f < 0.0009 * total:
            assert word not in got
    assert all(abs(n - exact[w]) <= 0.0001 * total for w, n in got.items())


def test_sport_classifier_beats_the_bar_on_held_out_rows(spark, sf001):
    pred = training_plans.sport_type_classifier(spark, sf001)
    recs = training_plans.read_training_jsonl(spark, sf001)
    usable = recs.where(
        F.col("sportType").isNotNull() & F.col("averageHR").isNotNull() & F.col("maxHR").isNotNull() & F.col("length").isNotNull()
    )
    held_out = usable.where(F.col("line_no") % 5 == 0).select("file", "line_no", F.lower("sportType").alias("label"))
    joined = held_out.join(pred, ["file", "line_no"], "left")
    row = joined.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc")).first()
    assert row["n"] == pred.count()
    assert row["acc"] >= 0.55


def test_match_model_beats_always_home(spark, sf001):
    everything = league_plans.match_result_model(spark, sf001)
    assert everything.count() == league_plans.read_match_csv(spark, sf001).count()
    result = everything.where("held_out")
    row = result.agg(
        F.avg((F.col("predicted") == F.col("result")).cast("double")).alias("acc"),
        F.avg((F.col("result") == F.lit("H")).cast("double")).alias("home"),
        F.min(F.col("p_home") + F.col("p_draw") + F.col("p_away")).alias("pmin"),
    ).first()
    assert row["acc"] > row["home"]
    assert row["pmin"] == pytest.approx(1.0)


def test_match_features_only_use_earlier_matches(spark):
    rows = [("s", 1, "1,A,B,3,0,1"), ("s", 2, "2,A,C,0,0,1"), ("s", 3, "3,B,A,1,0,1")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    feats = {r["match_id"]: r for r in models.match_features(league.read_matches(lines)).collect()}
    assert feats["1"]["home_games"] == 0 and feats["1"]["away_games"] == 0
    assert feats["2"]["home_ppg"] == 3.0 and feats["3"]["away_ppg"] == 2.0


@pytest.mark.parametrize(
    "query",
    [weblog_plans.log_billing, league_plans.league_table_job, corpus_plans.word_frequencies, search_plans.bigram_frequencies],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, query, monkeypatch):
    from quarry.plans import corpus, league, search, weblog

    plain = sorted(tuple(r) for r in query(spark, sf001).collect())
    original = spark.read.parquet

    class SpreadReader:
        def __getattr__(self, name):
            return getattr(spark.read, name)

        def parquet(self, *paths):
            return original(*paths).repartition(5)

    def spread(s, data_dir, name):
        return SpreadReader().parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

    for module in (corpus, league, search, weblog):
        monkeypatch.setattr(module, "read_table", spread)
    assert sorted(tuple(r) for r in query(spark, sf001).collect()) == plain
