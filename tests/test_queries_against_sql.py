"""Every query with a SQL twin returns the same rows as DuckDB over the sf0.01 tables.

Also checks that the plans stay inside the JVM (no Python evaluation) and
never build a Cartesian product.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.compare import assert_same_rows

MODULES = ["weblog", "league", "numbers", "corpus", "search", "graph", "training"]


def _pairs():
    out = []
    for name in MODULES:
        plan = importlib.import_module(f"quarry.plans.{name}")
        sql = importlib.import_module(f"quarry.plans.{name}_sql")
        for const, text in vars(sql).items():
            if const.endswith("_SQL") and not const.startswith("_") and const != "PARSED_LINES_SQL":
                fn = getattr(plan, const[: -len("_SQL")].lower())
                out.append(pytest.param(fn, text, id=f"{name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


PLAIN = [
    ("weblog", "log_billing"),
    ("weblog", "usage_customer_outer"),
    ("weblog", "client_sessions"),
    ("weblog", "late_lines"),
    ("league", "club_directory"),
    ("league", "league_standings_full"),
    ("corpus", "article_corpus_report"),
    ("search", "phrase_search"),
    ("search", "bigram_frequencies"),
    ("numbers", "factor_histogram"),
    ("training", "training_user_summary"),
    ("graph", "link_degree_stats"),
]


@pytest.mark.parametrize("module, name", PLAIN)
def test_plans_have_no_python_or_cartesian_nodes(spark, sf001, module, name):
    fn = getattr(importlib.import_module(f"quarry.plans.{module}"), name)
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_every_plan_function_takes_spark_and_folder():
    for name in MODULES:
        plan = importlib.import_module(f"quarry.plans.{name}")
        for fname, fn in inspect.getmembers(plan, inspect.isfunction):
            if fn.__module__ == plan.__name__ and not fname.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                assert params[:2] == ["spark", "data_dir"], fname
