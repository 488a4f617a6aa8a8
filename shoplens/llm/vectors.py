"""Bring a set of query vectors together with all vectors, in blocks of bounded size.

Vectors are dealt to blocks by a hash of their id, queries likewise, and each
query block meets each vector block in one task.  No side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
# Scores held at once, as a number of pairs.
PAIRS = 1 << 21


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector can be compared.

    Left out are rows without an id, and vectors that are null, empty or hold
    null, NaN or infinite components.  Of rows that repeat an id the smallest
    vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return (vectors.filter("vec_id is not null and size(embedding) > 0").filter(finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def block_count(rows: int, per_block: int) -> int:
    return max(1, -(-rows // per_block))


def meet(queries: DataFrame, vectors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
         n_queries: int, n_vectors: int) -> DataFrame:
    """Results of ``compare`` for every pair of a query block and a vector block; both need ``vec_id``."""
    n, m = block_count(n_queries, QUERIES_PER_BLOCK), block_count(n_vectors, VECTORS_PER_BLOCK)

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # New names for columns that both sides may have from the same table.
    left = queries.toDF(*queries.columns).withColumn("_q", dealt(n)).select("*", every(m).alias("_v"))
    right = vectors.withColumn("_v", dealt(m)).select("*", every(n).alias("_q"))
    return left.groupBy("_q", "_v").cogroup(right.groupBy("_q", "_v")).applyInArrow(compare, schema)


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Rows of a list column as a matrix; a shorter vector is filled up with zeros."""
    lists = column.combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))), dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values[offsets[0]:offsets[-1]]
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row its k-th largest score, or minus infinity if it has fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each row: larger scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    sorted_rows = rows[order]
    first = np.searchsorted(sorted_rows, sorted_rows)
    return order[np.arange(len(order)) - first < k]


def top(found: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best rows."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
