"""Link-graph ranks against a direct computation; workout JSON Lines parsing."""

from __future__ import annotations

import os

import pytest

from quarry.operators import graph, training


@pytest.fixture()
def links(spark):
    # A small crawl: a dead end (D), an uncrawled target (E), a self-link,
    # a repeated link, a page crawled twice and a page with a null list.
    rows = [
        ("A", ["B", "C", "C"]),
        ("B", ["A", "B"]),
        ("C", ["A", "D", "E"]),
        ("D", []),
        ("F", None),
        ("A", ["B", "C", "C"]),
    ]
    return spark.createDataFrame(rows, "page string, links array<string>")


def _direct_ranks(rows, rounds=None):
    pages = {}
    for page, out in rows:
        pages.setdefault(page, out)
    verts = set(pages)
    for out in pages.values():
        verts.update(out or [])
    n = len(verts)
    rank = {v: 1.0 / n for v in verts}
    steps = rounds if rounds is not None else 500
    for _ in range(steps):
        nxt = {v: 0.15 / n for v in verts}
        for page, out in pages.items():
            for t in out or []:
                nxt[t] += 0.85 * rank[page] / len(out)
        rank = nxt
    return rank


ROWS = [("A", ["B", "C", "C"]), ("B", ["A", "B"]), ("C", ["A", "D", "E"]), ("D", []), ("F", None), ("A", ["B", "C", "C"])]


def test_degrees_and_dead_ends(spark, links):
    stats = {r["page"]: (r["out_degree"], r["distinct_out"], r["in_degree"], r["in_table"]) for r in graph.degree_stats(links).collect()}
    assert stats == {
        "A": (3, 2, 2, True),
        "B": (2, 2, 2, True),
        "C": (3, 3, 2, True),
        "D": (0, 0, 1, True),
        "E": (0, 0, 1, False),
        "F": (0, 0, 0, True),
    }
    dead = {r["page"] for r in graph.dead_ends(links).collect()}
    assert dead == {"D", "E", "F"}


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_pagerank_rounds_match_direct_computation(spark, links, rounds):
    got = {r["page"]: r["rank"] for r in graph.pagerank(links, rounds=rounds).collect()}
    want = _direct_ranks(ROWS, rounds)
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-12)


def test_converged_ranks_and_surfer_estimate(spark, links):
    want = _direct_ranks(ROWS)
    got = {r["page"]: r["rank"] for r in graph.pagerank_converged(links).collect()}
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)
    est = {r["page"]: r["rank_est"] for r in graph.random_surfer_rank(links, walkers_per_page=400).collect()}
    total_error = sum(abs(est[v] - want[v]) for v in want)
    assert total_error <= 0.05 * sum(want.values())


def test_as_coded_ranks_and_shares(spark, links):
    n = 6
    got = {r["page"]: r["rank"] for r in graph.pagerank_as_coded(links).collect()}
    for page, deg in (("A", 3), ("B", 2), ("C", 3)):
        r = 1.0 / n
        for _ in range(10):
            r = 0.15 / n + 0.85 * r / deg
        assert got[page] == pytest.approx(r, rel=1e-12)
    assert set(got) == {"A", "B", "C"}
    shares = {r["page"]: r["share"] for r in graph.rank_shares(links).collect()}
    assert shares["B"] == pytest.approx(1.0 / n / 2)


def _jsonl(spark, lines):
    return spark.createDataFrame(
        [("sport/x.jsonl", i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string"
    )


def test_records_bad_lines_and_schema(spark):
    # Made-up workout lines, including malformed and blank ones.
    lines = [
        '{"userId": 1, "sportType": "running", "length": 30, "maxHR": 170, "averageHR": 140}',
        '{"averageHR": 100, "sportType": "Running", "userId": 2, "comment": "tab\\there \\"q\\" 😀", "maxHR": null}',
        "",
        "   ",
        '{"userId": 3, "sportType": "yoga", "len',
        '{"userId": 4} trailing',
        "[1, 2]",
        '{"userId": 5, "device": "watch", "sportType": null}',
    ]
    df = _jsonl(spark, lines)
    bad = [r["line_no"] for r in training.bad_lines(df).orderBy("line_no").collect()]
    assert bad == [5, 6, 7]
    fields = training.infer_fields(df)
    assert [f for f, _ in fields] == ["averageHR", "comment", "device", "length", "maxHR", "sportType", "userId"]
    assert dict(fields)["userId"] == "bigint" and dict(fields)["comment"] == "string"
    recs = {r["line_no"]: r for r in training.records(df).collect()}
    assert set(recs) == {1, 2, 8}
    assert recs[2]["comment"] == 'tab\there "q" 😀' and recs[2]["maxHR"] is None
    sports = {r["sport"]: (r["workouts"], r["max_hr"]) for r in training.per_sport(training.records(df)).collect()}
    assert sports == {"running": (1, 170), "Running": (1, None), None: (1, None)}
    assert [r["line_no"] for r in training.running(training.records(df)).collect()] == [1]


def test_stored_surfers_do_not_grow_with_their_number(spark):
    """Forty pages in a ring with 80,000 surfers: what is stored of them must be far less than a row each."""
    def stored():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)

    ring = spark.createDataFrame([(str(i), [str((i + 1) % 40), str((i + 7) % 40)]) for i in range(40)], "page string, links array<string>")
    graph.checkpoint_root(spark)
    before = stored()
    ranks = [r["rank_est"] for r in graph.random_surfer_rank(ring, walkers_per_page=2000).collect()]
    assert len(ranks) == 40 and all(abs(r - 1 / 40) < 0.1 / 40 for r in ranks)
    assert stored() - before < 80_000 * 16


def test_each_workout_line_is_parsed_once(spark):
    # Made-up records.
    lines = [("f", 1, '{"maxHR": 150, "sportType": "running"}'), ("f", 2, '{"maxHR": 150} {}'), ("f", 3, " "), ("f", 4, "{}")]
    recs = training.records(spark.createDataFrame(lines, "file string, line_no bigint, line string"), training.WORKOUT_FIELDS)
    assert [(r.line_no, r.maxHR, r.sportType) for r in recs.orderBy("line_no").collect()] == [(1, 150, "running"), (4, None, None)]
    plan = recs.where("maxHR is not null and sportType is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
