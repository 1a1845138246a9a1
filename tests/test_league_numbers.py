"""League reading, points and standings; integer factorisation and sums."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from quarry.operators import clubs, league, numbers


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_match_lines_validity_and_first_line_wins(spark):
    rows = [
        ("l/s1.csv", 1, "match_id,home,away,hg,ag,aud"),
        ("l/s1.csv", 2, "01,A,B,2,1,100"),
        ("l/s1.csv", 3, "01,A,B,0,0,999"),
        ("l/s1.csv", 4, "1,B,A,1,1,NA"),
        ("l/s1.csv", 5, "2,C,A,w/o,0,5"),
        ("l/s1.csv", 6, ""),
        ("l/s1.csv", 7, "3,C,B,1,2"),
        ("l/s1.csv", 8, '4,"C",B ,3,3,7,extra'),
        ("l/s1.csv", 2, "01,A,B,2,1,100"),
    ]
    matches = league.read_matches(_lines(spark, rows)).orderBy("match_id").collect()
    got = [(m["match_id"], m["line_no"], m["home_team"], m["away_team"], m["audience"]) for m in matches]
    assert got == [
        ("01", 2, "A", "B", 100),
        ("1", 4, "B", "A", None),
        ("3", 7, "C", "B", None),
        ("4", 8, '"C"', "B ", 7),
    ]
    bad = league.bad_lines(_lines(spark, rows)).orderBy("line_no").collect()
    assert [b["line_no"] for b in bad] == [1, 5, 6]


def test_points_and_standings(spark):
    rows = [
        ("s.csv", 1, "1,A,B,2,1,10"),
        ("s.csv", 2, "2,B,C,1,1,20"),
        ("s.csv", 3, "3,C,A,0,3,30"),
        ("t.csv", 1, "1,A,B,0,0,5"),
    ]
    matches = league.read_matches(_lines(spark, rows))
    table = league.full_standings(matches).orderBy("file", "position").collect()
    s = [(r["file"], r["team"], r["points"], r["position"], r["won"], r["drawn"], r["lost"]) for r in table]
    assert s == [
        ("s.csv", "A", 6, 1, 2, 0, 0),
        ("s.csv", "B", 1, 2, 0, 1, 1),
        ("s.csv", "C", 1, 3, 0, 1, 1),
        ("t.csv", "A", 1, 1, 0, 1, 0),
        ("t.csv", "B", 1, 2, 0, 1, 0),
    ]
    for r in table:
        assert r["points"] == 3 * r["won"] + r["drawn"]
    lines = league.report_lines(league.league_table(matches)).orderBy("file", "position").collect()
    assert lines[0]["line"] == "(A,6)"
    pts = league.match_points(matches).collect()
    assert sum(p["points"] for p in pts) == 3 * 2 + 2 * 2
    h2h = {(r["team"], r["opponent"]): (r["won"], r["lost"]) for r in league.head_to_head(matches).collect()}
    assert h2h[("A", "B")] == (1, 0) and h2h[("B", "A")] == (0, 1)


def test_audience_average_truncates_and_sorts(spark):
    rows = [("s", 1, "1,A,B,1,0,3"), ("s", 2, "2,A,C,1,0,4"), ("s", 3, "3,B,A,0,0,10")]
    report = league.audience_report(league.read_matches(_lines(spark, rows))).collect()
    assert [(r["home_team"], r["games"], r["total"], r["average"]) for r in report] == [("B", 1, 10, 10), ("A", 2, 7, 3)]


def test_clubs_lookup(spark):
    stadium = _lines(spark, [("s", 1, "1,Park"), ("s", 2, "01,Field"), ("s", 3, "2,Arena"), ("s", 4, "bad")])
    ground = _lines(spark, [("g", 1, "X,1"), ("g", 2, "Y,1"), ("g", 3, "X,01"), ("g", 4, "Z,9")])
    pairs = sorted(tuple(r) for r in clubs.stadium_club_pairs(stadium, ground).collect())
    assert pairs == [("Field", "X"), ("Park", "X"), ("Park", "Y")]
    club_list = _lines(spark, [("c", 1, "X"), ("c", 2, "W"), ("c", 3, "X")])
    players = _lines(spark, [("p", 1, "Ann,X"), ("p", 2, "Bo,X Y"), ("p", 3, "Cy,X"), ("p", 4, "nobody")])
    listed = sorted(tuple(r) for r in clubs.players_per_listed_club(club_list, players).collect())
    assert listed == [("W", 0), ("X", 2)]
    matches = league.read_matches(_lines(spark, [("m", 1, "1,X,W,1,0,5")]))
    directory = {r["club"]: r for r in clubs.club_directory(club_list, stadium, ground, players, matches).collect()}
    assert directory["X"]["stadiums"] == ["Field", "Park"] and directory["X"]["home_games"] == 1
    assert directory["W"]["stadiums"] == [] and directory["W"]["players"] == 0


def _brute_factors(n: int) -> list[int]:
    out, d = [], 2
    while d * d <= n:
        while n % d == 0:
            out.append(d)
            n //= d
        d += 1
    if n > 1:
        out.append(n)
    return out


@pytest.fixture()
def odd_numbers(spark):
    values = [-4, 0, 1, 2, 360, 2147483647, 2147483646, -2147483648, None, 360, 97 * 97, 65536, 1000003 * 2]
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_prime_factors_multiply_back(spark, odd_numbers):
    table = {r["n"]: (list(r["factors"]), r["copies"]) for r in numbers.factor_table(odd_numbers).collect()}
    assert set(table) == {2, 360, 2147483647, 2147483646, 97 * 97, 65536, 2000006}
    for n, (factors, _) in table.items():
        assert factors == _brute_factors(n)
    assert table[360] == ([2, 2, 2, 3, 3, 5], 2)


def test_factor_histogram_matches_brute_force(spark, odd_numbers):
    values = [v for (v,) in odd_numbers.collect() if v is not None and v >= 2]
    occ, rows = Counter(), Counter()
    for v in values:
        fs = _brute_factors(v)
        occ.update(fs)
        rows.update(set(fs))
    got = {r["prime"]: (r["occurrences"], r["numbers"]) for r in numbers.factor_histogram(odd_numbers).collect()}
    assert got == {p: (occ[p], rows[p]) for p in occ}


def test_sum_of_squares_exact(spark, odd_numbers):
    row = numbers.sum_of_squares(odd_numbers).first()
    values = [v for (v,) in odd_numbers.collect() if v is not None]
    assert row["total"] == Decimal(sum(v * v for v in values)) and row["rows"] == len(values)
    empty = spark.createDataFrame([(None,)], "n int")
    row = numbers.sum_of_squares(empty).first()
    assert (row["total"], row["rows"]) == (0, 0)
