"""Queries without a SQL twin, checked line by line against plain Python at sf0.01."""

from __future__ import annotations

import re

from quarry.plans import corpus as corpus_plans
from quarry.plans import league as league_plans
from quarry.sources.tables import read_table


def _balanced(line: str) -> bool:
    depth = 0
    for ch in line:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth < 0:
                return False
    return depth == 0


def test_balanced_parens_lines_match_python(spark, sf001):
    got = {(r["file"], r["line_no"]): (r["balanced"], r["brackets"]) for r in corpus_plans.balanced_parens_lines(spark, sf001).collect()}
    rows = read_table(spark, sf001, "article_lines").collect()
    assert len(got) == len(rows)
    for r in rows:
        line = r["line"]
        assert got[(r["file"], r["line_no"])] == (_balanced(line), line.count("(") + line.count(")"))


def test_bad_match_lines_match_python(spark, sf001):
    digits = re.compile(r"[0-9]+")
    want = set()
    for r in read_table(spark, sf001, "match_csv").collect():
        f = r["line"].split(",")
        valid = len(f) >= 5 and digits.fullmatch(f[3]) and digits.fullmatch(f[4])
        if not valid:
            want.add((r["file"], r["line_no"], r["line"]))
    got = league_plans.bad_match_lines(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r["file"], r["line_no"], r["line"]) for r in got} == want
    assert all(r["reason"] for r in got)
