"""Vector codes against exact arithmetic on Python integers, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _brute_force(rows, parts, entries, rounds, scale):
    """Codes and errors by vector and the codebooks, computed one component at a time."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    width = len(whole[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in whole]
    first = {i: v for i, v in sorted((r for r in cut if r[0] is not None), reverse=True)}
    books = [[first[i][p] for i in sorted(first)[:entries]] for p in range(parts)]

    def assign(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(v[p], e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[(assign(v, p)[1], v[p]) for _, v in cut] for p in range(parts)]
        for p in range(parts):
            for n in range(len(books[p])):
                if mine := [v for m, v in chosen[p] if m == n]:
                    books[p][n] = [sum(x) // len(mine) for x in zip(*mine)]
    coded = [(i, bytes(assign(v, p)[1] for p in range(parts)), sum(assign(v, p)[0] for p in range(parts))) for i, v in cut]
    return sorted(coded, key=repr), books


@pytest.mark.parametrize("size", [0.1, 9000.0])
def test_codes_equal_exact_arithmetic(spark, size):
    numbers = random.Random(3)
    rows = [(i * 7 % 90, [float(np.float32(numbers.gauss(0, size))) for _ in range(8)]) for i in range(90)]
    rows += [rows[0], (91, rows[0][1]), (None, rows[3][1])]  # a repeated row, a copy and a row without an id
    unusable = [(-5, None), (-4, []), (-3, [float("nan")] * 8), (-2, [None] * 8), (-1, [float("inf")] * 8), (95, [1.0])]
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows + unusable], SCHEMA).repartition(5)
    coded, books = vector_codes.compress(df, parts=4, entries=5, rounds=3)
    expected, expected_books = _brute_force(rows, 4, 5, 3, 4096)
    assert books.tolist() == expected_books
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in coded.collect()), key=repr) == expected


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0], 4, ""), (2, [0.5, 1.0], None, "")], SCHEMA)
    coded, books = vector_codes.compress(df, parts=2, keep=("label",))
    assert sorted(map(tuple, coded.collect())) == [(1, 4, b"\0\0", 0), (2, None, b"\0\0", 0)] and books.shape == (2, 2, 1)
    coded, books = vector_codes.compress(df.limit(0), keep=("label",))
    assert coded.count() == 0 and coded.columns == ["vec_id", "label", "code", "error"] and books.size == 0


@pytest.mark.parametrize("bits", [None, 5])
def test_products_are_exact_beyond_the_mantissa_of_floats(bits):
    random = np.random.default_rng(2)
    left, right = random.integers(-(1 << 27), 1 << 27, (20, 64)), random.integers(-(1 << 27), 1 << 27, (64, 9))
    left[0], right[:, 0] = -(1 << 27), (1 << 27) - 1
    exact = [[sum(int(a) * int(b) for a, b in zip(row, col)) for col in right.T] for row in left]
    assert vector_codes.exact_products(left, right, bits).tolist() == exact


def test_components_that_are_too_large_are_reported(spark):
    df = spark.createDataFrame([(1, [1e30, 1.0], 4, "")], SCHEMA)
    with pytest.raises(Exception, match="beyond 64 bits"):
        vector_codes.compress(df, parts=2)[0].collect()
