"""Hard negatives against brute force over random, repeated and unusable vectors."""

import math

import numpy as np
import pytest

from shoplens.llm import hard_negatives as H
from shoplens.llm import vectors as V

SCHEMA = "vec_id bigint, embedding array<double>, label int, positives string, score int"


def expected(rows: list[tuple], every: int) -> set[tuple]:
    own = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = set()
    for anchor, a, label in own:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in own if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -n) for n, i, other in scored if other != label and -50 * p <= -100 * n <= -95 * p][:3]
            out |= {(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(near, 1)}
    return out


def found(spark, rows: list[tuple], every: int) -> list[tuple]:
    return [tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), every).collect()]


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr(V, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(V, "QUERIES_PER_BLOCK", 10)
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((500, 12)) + 0.4
    vectors[100:170] = vectors[100]
    rows = [(i, v.tolist(), int(i * 7 % 11 % 3)) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2010, [], 1), (2020, [float("nan")] * 12, 1), (2030, [1.0] * 12, None), (None, [1.0] * 12, 1),
           (2040, [None] * 12, 1), (2050, [float("-inf")] * 12, 1)]
    result = found(spark, [(*r, "x", 1) for r in [*rows, *rows[:9], *odd]], 10)
    assert len(result) == len(set(result)) and set(result) == expected(rows, 10)


@pytest.mark.parametrize("size", [1, 2**20, 2**45, 2**70])
def test_scores_are_exact_at_any_size(size):
    draw = np.random.default_rng(4)
    a, b = (np.floor(draw.standard_normal((n, 1500)) * 300) * size for n in (7, 9))
    plain = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert [[int(x) for x in row] for row in H.exact_scores(a, b)] == plain


def test_large_and_few_vectors(spark):
    large = [(0, [3e6, 0.0], 0), (1, [2e7, 1.0], 0), (2, [1.5e7, 0.5], 1), (3, [1.5e7, 0.25], 1), (4, [-1.0, 0.0], 1)]
    assert set(found(spark, [(*r, "x", 1) for r in large], 50)) == expected(large, 50) != set()
    assert found(spark, [(*r, "x", 1) for r in large[:1]], 50) == [] == found(spark, [], 50)
