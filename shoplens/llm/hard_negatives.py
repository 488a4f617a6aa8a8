"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole-number vectors and must be exact, since a
window around each positive's score decides.  They are computed in a residue
number system: matrices are multiplied modulo several small primes, where
every product and sum stays exact in single precision, and the Chinese
remainder theorem gives the signed scores back.
"""

from __future__ import annotations

from functools import lru_cache
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import vectors as V
from shoplens.llm.storage import stored

ANCHOR_EVERY = 50
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative scores between these percentages of a positive's score.
LEAST, MOST = 50, 95
LONG = 2**63 - 1
# Whole numbers up to these are exact in single and in double precision.
SINGLE, DOUBLE = 1 << 24, 1 << 53


@lru_cache(maxsize=1)
def _primes() -> list[int]:
    """Primes below 256, the largest first, and then larger ones for very large numbers."""
    found = [p for p in range(2, 4000) if all(p % q for q in range(2, int(p**0.5) + 1))]
    return [p for p in reversed(found) if p < 256] + [p for p in found if p > 256]


def moduli(bound: int) -> list[int]:
    """As many primes as are needed to tell all whole numbers from ``-bound`` to ``bound`` apart."""
    chosen, size = [], 1
    for p in _primes():
        if size > 2 * bound:
            break
        chosen.append(p)
        size *= p
    return chosen


def _residues(x: np.ndarray, p: int) -> np.ndarray:
    """Numbers of the smallest size that are equal to x modulo p."""
    rest = np.fmod(x, p)
    return (rest - p * np.rint(rest / p)).astype(np.float32)


def _product(a: np.ndarray, b: np.ndarray, p: int) -> np.ndarray:
    """``a @ b.T`` modulo p, in parts of as many columns as keep the sums exact."""
    a, b = _residues(a, p), _residues(b, p)
    columns = max(1, SINGLE // (p // 2 + 1) ** 2 - 1)
    total = np.zeros((len(a), len(b)), np.float32)
    for k in range(0, a.shape[1], columns):
        total = _residues(total + a[:, k:k + columns] @ b[:, k:k + columns].T, p)
    return total


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers.

    They come as doubles if these are exact, and as Python's whole numbers otherwise.
    """
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    primes = moduli(largest[0] * largest[1] * a.shape[1])
    size = prod(primes)
    fits = 2 * size * sum(primes) < DOUBLE
    total = np.zeros((len(a), len(b)), np.float64 if fits else object)
    for p in primes:
        # This weight is 1 modulo p and 0 modulo the other primes.
        weight = size // p * pow(size // p, -1, p)
        part = _product(a, b, p)
        total += part.astype(np.float64) * weight if fits else part.astype(np.int64).astype(object) * weight
    if fits:
        return total - size * np.rint(total / size)
    total %= size
    return np.where(2 * total > size, total - size, total)


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of each row's k largest allowed scores; of equal ones the first places count."""
    n = scores.shape[1]
    if scores.dtype != object and np.abs(scores).max(initial=0) * n >= DOUBLE / 2:
        scores = np.vectorize(int, otypes=[object])(scores)
    order = np.where(allowed, scores * n - np.arange(n), -np.inf)
    k = min(k, n)
    places = np.argpartition(order, n - k, axis=1)[:, n - k:]
    rows = np.repeat(np.arange(len(scores)), k)
    places = places.ravel()
    real = allowed[rows, places]
    return rows[real], places[real]


def _compare(asked: pa.Table, held: pa.Table, negatives: bool) -> pa.Table:
    """The best positives of each anchor in a block, or with ``negatives`` the best rows for each of its positives."""
    held = held.sort_by("vec_id")
    ids, anchors = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
    labels, own_labels = (np.array(t.column("label").to_pylist()) for t in (held, asked))
    out: list[tuple] = []
    if len(ids) and len(anchors):
        queries, vectors = V.same_width(*(np.floor(SCALE * V.matrix(t.column("embedding"), np.float64)) for t in (asked, held)))
        targets = asked.column("positives").to_pylist() if negatives else None
        at_once = max(1, V.PAIRS // len(ids))
        for start in range(0, len(anchors), at_once):
            part = slice(start, start + at_once)
            scores, own = exact_scores(queries[part], vectors), anchors[part]
            same = own_labels[part, None] == labels
            if not negatives:
                rows, places = _first(scores, same & (own[:, None] != ids), POSITIVES)
                out.append((own[rows], np.zeros(len(rows), int), ids[places], scores[rows, places]))
                continue
            for rank in range(POSITIVES):
                has = np.array([len(t) > rank for t in targets[part]], bool)
                least = np.array([t[rank] if len(t) > rank else 0 for t in targets[part]], scores.dtype)[:, None]
                near = (LEAST * least <= 100 * scores) & (100 * scores <= MOST * least)
                rows, places = _first(scores, near.astype(bool) & ~same & has[:, None], NEGATIVES)
                out.append((own[rows], np.full(len(rows), rank + 1), ids[places], scores[rows, places]))
    found = [np.concatenate([p[i] for p in out]) if out else np.zeros(0) for i in range(4)]
    limited = [max(-LONG - 1, min(LONG, int(x))) for x in found[3]]
    return pa.table({"anchor_id": pa.array(found[0].astype(np.int64)), "positive": pa.array(found[1].astype(np.int32)),
                     "vec_id": pa.array(found[2].astype(np.int64)), "score": pa.array(limited, pa.int64())})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that can take part.

    Left out are rows without an id or a label, and vectors that are null,
    empty or hold null, NaN or infinite components.  Of rows that repeat an id
    the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return (vectors.filter("vec_id is not null and label is not null and size(embedding) > 0").filter(finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*"))


def hard_negatives(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY) -> DataFrame:
    """Hard negatives of each anchor, the rows whose id can be divided by ``anchor_every``.

    A component x counts as floor(256 x), and a score is the inner product with
    the anchor.  An anchor's positives are the 5 other rows of its label with
    the highest scores.  For each, the 3 highest scores of other labels between
    50 % and 95 % of the positive's are returned: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Ties go to the smaller id.  A shorter vector counts as
    filled up with zeros, scores beyond a long are set to its limits, and
    columns other than ``vec_id``, ``label`` and ``embedding`` are ignored.
    """
    own = stored(labelled_vectors(vectors), "labelled-vectors")
    anchors = own.filter(F.col("vec_id") % anchor_every == 0)
    n_anchors, n = anchors.count(), own.count()
    schema = "anchor_id bigint, positive int, vec_id bigint, score bigint"

    def positives_of(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _compare(asked, held, False)

    def negatives_of(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _compare(asked, held, True)

    positives = stored(_ranked(V.meet(anchors, own, positives_of, schema, n_anchors, n), POSITIVES), "positives")
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives"))
    negatives = _ranked(V.meet(anchors.join(listed, "vec_id"), own, negatives_of, schema, n_anchors, n), NEGATIVES)
    positives = positives.select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"),
                                 F.col("score").alias("positive_score"))
    return negatives.join(positives, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
