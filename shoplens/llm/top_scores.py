"""Exact top-k search by a three-phase uniform threshold.

A score is the sum of partial scores, one for each group of components.  Every
block of vectors holds one list of partial scores for each group.

1. Each list gives its k best entries.  The k-th best total among them is a
   cutoff that no true result lies below.
2. The cutoff goes to all blocks.  The lengths of two vectors' parts bound their
   partial scores, and vectors whose bounds stay below the cutoff for every query
   are skipped.  A total can only reach the cutoff if a partial score reaches its
   share, so each list gives the entries that do.
3. The remaining partial scores of those entries are added, which makes their
   totals exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import vectors as V
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

K = 5
QUERY_EVERY = 50
LISTS = 4
SCALE = 256
# Whole numbers up to this size are exact in double precision.
EXACT = 2.0**53


def whole_numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.floor(SCALE * V.matrix(column, np.float64))


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Scores by group of components; the groups have about equal sizes."""
    edges = np.linspace(0, queries.shape[1], LISTS + 1).astype(int)
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < EXACT:
        return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges[:-1], edges[1:])]
    # Rare large components: exact whole numbers of any size.
    large = [np.vectorize(int, otypes=[object])(x) for x in (queries, vectors)]
    return [np.dot(large[0][:, a:b], large[1][:, a:b].T) if a < b else np.zeros((len(queries), len(vectors)), object)
            for a, b in zip(edges[:-1], edges[1:])]


def reachable(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Places of the vectors whose total can reach the cutoff of at least one query."""
    edges = np.linspace(0, queries.shape[1], LISTS + 1).astype(int)
    lengths = [np.stack([np.linalg.norm(x[:, a:b], axis=1) for a, b in zip(edges[:-1], edges[1:])], axis=1) for x in (queries, vectors)]
    # A little more, as lengths are rounded.
    most = lengths[0] @ lengths[1].T * (1 + 1e-9) + 1
    return np.flatnonzero((most >= least.astype(np.float64)[:, None] * (1 - 1e-9 * np.sign(least.astype(np.float64)))[:, None]).any(axis=0))


def _search(asked: pa.Table, held: pa.Table, k: int, cutoff: bool) -> pa.Table:
    """The first phase for a pair of blocks, or with ``cutoff`` the other two."""
    ids, query_ids = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
    out: list[tuple] = []
    if len(ids) and len(query_ids):
        queries, vectors = V.same_width(whole_numbers(asked.column("embedding")), whole_numbers(held.column("embedding")))
        least = np.array([-np.inf if c is None else c for c in asked.column("cutoff").to_pylist()], object) if cutoff else None
        at_once = max(1, V.PAIRS // LISTS // len(ids))
        for start in range(0, len(query_ids), at_once):
            own, part = query_ids[start:start + at_once], queries[start:start + at_once]
            places = reachable(part, vectors, least[start:start + at_once]) if cutoff else slice(None)
            held_ids = ids[places]
            if not len(held_ids):
                continue
            lists = partial_scores(part, vectors[places])
            total, other = sum(lists), own[:, None] != held_ids
            chosen = np.zeros(total.shape, bool)
            for scores in lists:
                if cutoff:
                    bound = least[start:start + at_once, None].astype(total.dtype)
                    chosen |= LISTS * scores >= bound
                else:
                    scores = np.where(other, scores, -np.inf)
                    # Ties at the edge of a list don't matter for a cutoff.
                    n = min(k, len(ids))
                    np.put_along_axis(chosen, np.argpartition(scores, len(ids) - n, axis=1)[:, len(ids) - n:], True, axis=1)
            if cutoff:
                chosen &= total >= bound
            rows, places = np.nonzero(chosen & other)
            scores = total[rows, places]
            kept = V.best(rows, held_ids[places], scores, k)
            out.append((own[rows[kept]], held_ids[places[kept]], scores[kept]))
    columns = [np.concatenate([p[i] for p in out]) if out else np.zeros(0) for i in range(3)]
    limit = 2**63 - 1
    scores = [max(-limit - 1, min(limit, int(x))) for x in columns[2]]
    return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)),
                     "score": pa.array(scores, pa.int64())})


def top_scores(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The k largest inner products of each query with other vectors, in whole numbers.

    Both tables have ``vec_id`` and ``embedding`` as from ``usable_vectors``.
    A component x counts as floor(256 x).  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller id, scores beyond a long
    are set to its limits, and a shorter vector counts as filled up with zeros.
    """
    n_queries, n_vectors = queries.count(), vectors.count()
    schema = "query_id bigint, vec_id bigint, score bigint"

    def first(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _search(asked, held, k, False)

    def second(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _search(asked, held, k, True)

    seen = V.meet(queries, vectors, first, schema, n_queries, n_vectors)
    cutoffs = (V.top(seen, k).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
               .filter(F.col("n") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    # Queries with fewer than k other vectors have no cutoff.
    asked = queries.join(stored(cutoffs, "cutoffs"), "vec_id", "left")
    return V.top(V.meet(asked, vectors, second, schema, n_queries, n_vectors), k)


def top_scored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest whole-number inner products for every fiftieth one."""
    vectors = stored(V.usable_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    return top_scores(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
