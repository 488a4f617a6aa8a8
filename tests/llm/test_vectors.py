"""Vector searches against brute force over random, repeated and unusable vectors."""

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import nearest as N
from shoplens.llm import top_scores as T
from shoplens.llm import vectors as V

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double"


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((600, 24)).astype(np.float32)
    rows[100:160] = rows[100]
    return {i: v for i, v in enumerate(rows)}


@pytest.fixture(scope="module")
def frame(spark, table):
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 24), (1003, [float("inf")] * 24), (1004, [None] * 24), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in table.items()]
    return spark.createDataFrame([(i, v, 1, 0.5) for i, v in [*rows, *rows[:5], *odd]], SCHEMA).repartition(7)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(V, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(V, "QUERIES_PER_BLOCK", 10)


def expected(table, every: int, k: int, scaled: bool) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(table))
    rows = np.stack(list(table.values())).astype(np.float64)
    rows = np.floor(256 * rows) if scaled else rows
    out = {}
    for i in ids[ids % every == 0]:
        score = (rows * rows[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def by_query(df) -> dict[int, list[tuple[int, float]]]:
    found: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], float(r["score"])))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_top_scores_are_exact(frame, table, small_blocks):
    vectors = V.usable_vectors(frame)
    assert by_query(T.top_scores(vectors.filter("vec_id % 20 = 0"), vectors, 5)) == expected(table, 20, 5, True)


def test_nearest_vectors_are_found(frame, table, small_blocks):
    index = N.build_index(frame)
    found, want = by_query(N.nearest(index.filter("vec_id % 20 = 0"), index, 20)), expected(table, 20, 20, False)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in found[q]}) for q in want)
    assert found.keys() == want.keys() and hits >= 0.95 * 20 * len(want)
    # Copies of one vector tie, so the smaller ids come first.
    assert [i for i, _ in found[100]][:5] == [101, 102, 103, 104, 105]


def test_error_bounds_hold():
    draw = np.random.default_rng(2)
    vectors, queries = draw.standard_normal((3000, 64)), draw.standard_normal((20, 64))
    guess, error = N.estimate(queries, *N.encode(vectors))
    assert np.mean(np.abs(guess - queries @ vectors.T) <= error) > 0.93
    assert np.corrcoef(guess.ravel(), (queries @ vectors.T).ravel())[0, 1] > 0.75


def test_large_components_are_exact(spark):
    rows = [(0, [3e12, 1.0]), (1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [-3e12, 0.0])]
    vectors = V.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = by_query(T.top_scores(vectors.filter("vec_id = 0"), vectors, 5))[0]
    assert [i for i, _ in found] == [2, 1, 3] and found[0][1] == 768 * 10**12 * 256 + 256 * 768


def test_cutoffs_above_double_precision(spark):
    # Totals are 2**54 - 1 and a little less; as doubles they would be rounded up.
    rows = [(0, [2.0**18, 1 / 256]), *[(i, [2.0**20, -(i * 1.0) / 256]) for i in range(1, 9)]]
    vectors = V.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = by_query(T.top_scores(vectors.filter("vec_id = 0"), vectors, 5))
    scores = [(r["vec_id"], r["score"]) for r in T.top_scores(vectors.filter("vec_id = 0"), vectors, 5).orderBy("rank").collect()]
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5] and scores == [(i, 2**54 - i) for i in range(1, 6)]


def test_vectors_below_the_cutoff_are_not_multiplied(monkeypatch):
    draw = np.random.default_rng(6)
    vectors = np.concatenate([draw.standard_normal((50, 16)), draw.standard_normal((500, 16)) / 100]).tolist()
    held = pa.table({"vec_id": pa.array(range(550)), "embedding": pa.array(vectors, pa.list_(pa.float64()))})
    best = T._search(held.slice(0, 3), held, 5, False)
    cutoffs = [sorted(s for q, s in zip(best["query_id"].to_pylist(), best["score"].to_pylist()) if q == i)[-5] for i in range(3)]
    multiplied, plain = [], T.partial_scores
    monkeypatch.setattr(T, "partial_scores", lambda q, v: multiplied.append(len(v)) or plain(q, v))
    found = T._search(held.slice(0, 3).append_column("cutoff", pa.array(cutoffs, pa.int64())), held, 5, True)
    want = expected(dict(enumerate(np.array(vectors))), 1, 5, True)
    assert sum(multiplied) <= 50 and sorted(zip(found["query_id"].to_pylist(), found["vec_id"].to_pylist(), found["score"].to_pylist())) == sorted(
        (q, i, s) for q in range(3) for i, s in want[q])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.0, 0.0]), (40, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    index, vectors = N.build_index(few), V.usable_vectors(few)
    assert by_query(N.nearest(index, index, 20)) == {0: [(40, 0.5)], 40: [(0, 0.5)]}
    assert [i for i, _ in by_query(T.top_scores(vectors, vectors, 5))[0]] == [40, 20]
    none = few.limit(0)
    assert N.nearest(N.build_index(none), N.build_index(none), 20).count() == 0
    assert T.top_scores(V.usable_vectors(none), V.usable_vectors(none)).count() == 0
