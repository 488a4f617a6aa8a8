"""Approximate nearest neighbours by randomly rotated one-bit codes.

Each vector is rotated at random and kept as the signs of its components, one
bit each, with two correction scalars: its length, and the inner product of
its direction with its code.  A query is rotated alike and rounded to four
bits a component, so that inner products with codes are counts of common bits.
The estimate of an inner product has a known error bound.  A vector is
compared exactly only if its upper bound reaches the k-th best lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import vectors as V
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

SEED = 7
K = 20
QUERY_EVERY = 20
QUERY_BITS = 4
# Half the width of the error interval in units of its standard deviation's bound.
CONFIDENCE = 1.9


@lru_cache(maxsize=4)
def rotation(width: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, lengths, and inner products of each direction with its code."""
    turned = vectors.astype(np.float32) @ rotation(vectors.shape[1], seed)
    length = np.linalg.norm(turned, axis=1)
    agreement = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-30) / np.sqrt(vectors.shape[1])
    return _packed(turned > 0), length, np.maximum(agreement, 1e-6)


def estimate(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, agreement: np.ndarray,
             seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all codes, and their error bounds."""
    width = queries.shape[1]
    turned = queries.astype(np.float32) @ rotation(width, seed)
    low, levels = turned.min(axis=1, keepdims=True), (1 << QUERY_BITS) - 1
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / levels, 1e-30)
    whole = np.rint((turned - low) / step).astype(np.uint8)
    common = np.zeros((len(queries), len(codes)), np.int32)
    for bit in range(QUERY_BITS):
        plane = _packed(whole >> bit & 1)
        for word in range(codes.shape[1]):
            common += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int32) << bit
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int32)
    # The code stands for the unit vector with components +-1/sqrt(width).
    with_code = (2 * (step * common + low * ones) - step * whole.sum(axis=1, keepdims=True, dtype=np.int32) - low * width) / np.sqrt(width)
    spread = np.sqrt(np.maximum(1 - agreement**2, 0) / max(1, width - 1)) / agreement
    rounding = step / 2 / agreement
    reach = np.linalg.norm(turned, axis=1, keepdims=True)
    return with_code * (length / agreement), (CONFIDENCE * spread * reach + rounding) * length


def build_index(vectors: DataFrame) -> DataFrame:
    """Every usable vector with its code and correction scalars; all-zero vectors are left out."""
    nonzero = V.usable_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("embedding")
                sizes = np.diff(lists.offsets.to_numpy())
                code, length, agreement = [None] * len(sizes), np.zeros(len(sizes)), np.zeros(len(sizes))
                for width in np.unique(sizes):
                    at = np.flatnonzero(sizes == width)
                    codes, length[at], agreement[at] = encode(V.matrix(pa.chunked_array([lists.take(pa.array(at))]), np.float64))
                    for i, c in zip(at, codes):
                        code[i] = c.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), lists, pa.array(code, pa.binary()), pa.array(length), pa.array(agreement)],
                    names=["vec_id", "embedding", "code", "length", "agreement"])

    kind = nonzero.schema["embedding"].dataType.simpleString()
    return nonzero.mapInArrow(coded, f"vec_id bigint, embedding {kind}, code binary, length double, agreement double")


def nearest(queries: DataFrame, index: DataFrame, k: int = K) -> DataFrame:
    """The k vectors with the largest inner products for each query, itself left out.

    ``queries`` are rows of the index.  Vectors are compared with queries of
    the same width only.  Returns ``query_id``, ``rank``, ``vec_id`` and the
    exact ``score``; ties go to the smaller id.
    """
    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = []
        widths = [np.array([len(x) for x in t.column("code").to_pylist()]) for t in (asked, held)]
        for width in np.intersect1d(*widths):
            parts += _compare(*(t.take(np.flatnonzero(w == width)) for t, w in zip((asked, held), widths)), k)
        found = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(3)]
        return pa.table({"query_id": pa.array(found[0].astype(np.int64)), "vec_id": pa.array(found[1].astype(np.int64)),
                         "score": pa.array(found[2].astype(np.float64))})

    found = V.meet(queries.select("vec_id", "embedding", "code"), index, compare,
                   "query_id bigint, vec_id bigint, score double", queries.count(), index.count())
    return V.top(found, k)


def _compare(asked: pa.Table, held: pa.Table, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids, query_ids = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
    queries, vectors = V.same_width(V.matrix(asked.column("embedding"), np.float64), V.matrix(held.column("embedding"), np.float64))
    codes = np.frombuffer(b"".join(held.column("code").to_pylist()), np.uint64).reshape(len(ids), -1)
    length, agreement = held.column("length").to_numpy(), held.column("agreement").to_numpy()
    out, at_once = [], max(1, V.PAIRS // len(ids))
    for start in range(0, len(query_ids), at_once):
        part, own = queries[start:start + at_once], query_ids[start:start + at_once]
        guess, error = estimate(part, codes, length, agreement)
        guess[own[:, None] == ids] = -np.inf
        rows, places = np.nonzero(guess + error >= V.kth_largest(guess - error, k)[:, None])
        real = ids[places] != own[rows]
        rows, places = rows[real], places[real]
        scores = np.concatenate([(part[rows[i:i + V.PAIRS // 64]] * vectors[places[i:i + V.PAIRS // 64]]).sum(axis=1)
                                 for i in range(0, len(rows), V.PAIRS // 64)] or [np.zeros(0)])
        kept = V.best(rows, ids[places], scores, k)
        out.append((own[rows[kept]], ids[places[kept]], scores[kept]))
    return out


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    index = stored(build_index(read_table(spark, data_dir, "embeddings")), "vector-index")
    return nearest(index.filter(F.col("vec_id") % QUERY_EVERY == 0), index)
