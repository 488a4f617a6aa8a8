"""Quality scores learned from pairs of documents of which one is preferred.

The Bradley-Terry model gives each document a score, linear in features of
its whole text, so that the chance of a document being preferred to another
is the logistic function of the difference of their scores.  It is fitted by
logistic loss on feature differences.  The cut between good and bad is the
quantile of the scores that leaves the labelled share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language import chance
from shoplens.sources.tables import read_table

FOLDS = 3
HELD_OUT_FOLD = 1
# The model is fitted on about this many labelled documents, chosen by a hash of the id.
LABELLED_ROWS = 20_000
PAIRS_PER_ROW = 8

# Bytes by kind: upper-case, lower-case, digit, blank, line end, full stop or comma, bar, exclamation mark,
# other ASCII signs, and bytes of other letters.
_KINDS = np.full(256, 8, np.int64)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t",
                                b"\r\n", b".,", b"|", b"!")):
    _KINDS[np.frombuffer(_bytes, np.uint8)] = _kind
_KINDS[128:] = 9
N_FEATURES = 16
PART = 1 << 22


def features(text: str) -> np.ndarray:
    """Shares of kinds of characters, repetition and lengths of a whole text."""
    raw = text.encode()
    kinds = np.zeros(10)
    for at in range(0, len(raw), PART):
        kinds += np.bincount(_KINDS[np.frombuffer(raw[at:at + PART], np.uint8)], minlength=10)
    words, lines = raw.split(), raw.splitlines()
    n, letters = max(1, len(raw)), max(1.0, kinds[0] + kinds[1])
    distinct = len(set(words))
    return np.array([
        np.sqrt(kinds[0] / letters), np.sqrt(kinds[2] / n), kinds[3] / n, np.sqrt(kinds[4] / n), np.sqrt(kinds[5] / n),
        np.sqrt(kinds[6] / n), np.sqrt(kinds[7] / n), np.sqrt(kinds[8] / n), kinds[9] / n,
        np.log1p(len(words)), np.log1p(distinct) - np.log1p(len(words)),
        1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(words))),
        np.log1p(len(words) / max(1, len(lines))), float(not words), float(len(words) < 5)])


@dataclass
class QualityModel:
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.middle) / self.spread, -8, 8)
        return 1 / (1 + np.exp(self.cut - scaled @ self.weights))


def fit_pairs(better: np.ndarray, worse: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights that minimise the logistic loss of the differences, by Newton's method."""
    gaps = better - worse
    weights = np.zeros(gaps.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ wrong - penalty * weights
        bend = (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps + penalty * np.eye(len(weights))
        change = np.linalg.solve(bend, slope)
        weights += change / max(1.0, np.abs(change).max())
    return weights


def fit_quality(rows: np.ndarray, good: np.ndarray, seed: int = 3) -> QualityModel:
    """Fit on features and labels; with labels of one kind only, all scores lie on that kind's side."""
    middle = rows.mean(axis=0) if len(rows) else np.zeros(N_FEATURES)
    spread = np.maximum(rows.std(axis=0), 1e-3) if len(rows) else np.ones(N_FEATURES)
    if good.all() or not good.any():
        return QualityModel(middle, spread, np.zeros(N_FEATURES), -1.0 if good.all() else 1.0)
    scaled = np.clip((rows - middle) / spread, -8, 8)
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_ROW * len(rows)
    weights = fit_pairs(scaled[draw.choice(np.flatnonzero(good), n)], scaled[draw.choice(np.flatnonzero(~good), n)])
    return QualityModel(middle, spread, weights, float(np.quantile(scaled @ weights, 1 - good.mean())))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the part of the documents whose labels are not learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def _feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)
    return of(F.coalesce(text, F.lit("")))


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> QualityModel:
    """Learn from the documents with a label; rows without a label or id are left out."""
    labels = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = most_rows / max(1, labels.count())
    chosen = labels.filter(chance("doc_id", 6) < share)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", _feature_column(F.col("text")).alias("x")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["x"]))
    return fit_quality(np.array([r["x"] for r in rows]).reshape(-1, N_FEATURES), np.array([r["quality"] == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on, else 0) to each row, replacing columns of those names.

    Null and empty texts are scored like other texts, by features that are mostly zero.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.score(np.array([features(t) for t in texts]).reshape(-1, N_FEATURES)))

    kept = docs.select(*[F.col(c) for c in docs.columns if c.lower() not in {"score", "predicted"}])
    scored = kept.withColumn("score", score(F.coalesce("text", F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
