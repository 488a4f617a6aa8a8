"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled to
length one.  Each language has several centroids, since its texts differ by
kind; a text gets the language of the centroid with the largest cosine.  A
text that is much further from it than learned texts of similar length is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

BUCKETS = 4096
UNKNOWN = "und"
CENTROIDS = 4
# Centroids are fitted on about this many texts of each language, chosen by a
# hash of the id; document frequencies come from all texts to learn from.
TEXTS_PER_LANGUAGE = 2000
# Every language has at least one centroid, and several as long as all together are at most so many (128 MB).
MOST_CENTROIDS = 8192
# A text is rejected below this share of a low quantile of the cosines of learned texts of similar length.
REJECT_SHARE, LOW_QUANTILE = 0.6, 0.01
# Similar lengths differ by a factor of at most two; if fewer texts have one, the nearest lengths count.
LEAST_SIMILAR = 20
LENGTHS = BUCKETS.bit_length()
FOLDS = 5
PART = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and (size + len(text) > PART or len(group) >= 512):
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _kept(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters or blanks by code point, and which of them count: letters, and a blank after each word."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    keep = letters != 32
    keep[1:] |= keep[:-1].copy()
    return letters, keep


def _buckets(letters: np.ndarray) -> np.ndarray:
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - 12)


def _long_text_counts(text: str) -> np.ndarray:
    """Counts for one text, read in parts of bounded size; a part begins with the last two letters before it."""
    total, before, in_word = np.zeros(BUCKETS, np.int64), np.full(1, 32, np.uint32), False
    for at in range(0, len(text) + 1, PART):
        letters, keep = _kept(text[at:at + PART] + " " * (at + PART > len(text)))
        keep[0] |= in_word
        in_word = letters[-1] != 32
        letters = np.concatenate([before, letters[keep]])
        total += np.bincount(_buckets(letters), minlength=BUCKETS)
        before = letters[-2:]
    return total


def trigram_counts(texts: list[str]) -> Iterator[np.ndarray]:
    """Counts by bucket of the letter trigrams of each whole text, a matrix for some texts at a time.

    A text counts as its words with a single blank before, between and after
    them, so that a single letter makes one trigram.
    """
    for group in _groups(texts):
        if len(group) == 1 and len(group[0]) > PART:
            yield _long_text_counts(group[0])[None, :]
            continue
        lengths = np.array([len(t) + 2 for t in group])
        letters, keep = _kept("".join(f" {t} " for t in group))
        keep[np.cumsum(lengths) - lengths] = True
        row = np.repeat(np.arange(len(group)), lengths)[keep]
        own = row[:-2] == row[2:]
        yield np.bincount((row[:-2] * BUCKETS + _buckets(letters[keep]))[own], minlength=len(group) * BUCKETS).reshape(-1, BUCKETS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster_centroids(vectors: np.ndarray, k: int = CENTROIDS, steps: int = 12) -> np.ndarray:
    """Up to k unit centroids of unit vectors, each start as far as possible from those before."""
    chosen = [int(np.argmax(vectors @ vectors.sum(axis=0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(k, len(vectors)) and nearest.min() < 1 - 1e-6:
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(steps):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == j].sum(axis=0) if (own == j).any() else centroids[j] for j in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def length_class(counts: np.ndarray) -> np.ndarray:
    """Binary logarithm of the number of different trigrams, so that repeated lines don't make a text longer."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def rejection_limits(lengths: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """The least cosine to accept for each class of lengths, from those of learned texts."""
    limits = np.zeros(LENGTHS)
    for k in range(LENGTHS):
        apart = np.abs(lengths - k)
        reach = max(1, np.sort(apart)[min(LEAST_SIMILAR, len(apart)) - 1])
        limits[k] = REJECT_SHARE * np.quantile(cosines[apart <= reach], LOW_QUANTILE)
    return limits


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    """True for the part of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for counts in trigram_counts(batch.column("text").to_pylist()):
            found += (counts > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], names=["bucket", "n"])


def chance(doc_id: str, seed: int) -> Column:
    """A number from 0 up to 1 that looks random but is always the same for an id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(2.0**53)


def _count_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for counts in trigram_counts(batch.column("text").to_pylist()):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(counts.astype(np.int32).ravel()), BUCKETS).cast(pa.list_(pa.int32()))
            part = batch.slice(at, len(counts))
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("chance"), lists], names=["lang", "chance", "counts"])
            at += len(counts)


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language from all rows that have a text and a language."""
    learn = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = stored(learn.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n")), "languages")
    total, n_languages = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    found = np.zeros(BUCKETS)
    for r in learn.mapInArrow(_frequencies, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        found[r[0]] = r[1]
    idf = (np.log((1 + total) / (1 + np.minimum(found, total))) + 1).astype(np.float32)
    k = max(1, min(CENTROIDS, MOST_CENTROIDS // max(1, n_languages)))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack(rows.sort_values("chance")["counts"].tolist())
        counts = counts[counts.any(axis=1)]
        if not len(counts):
            return pd.DataFrame({"lang": [], "centroid": [], "floors": []})
        vectors = unit_vectors(counts, idf)
        centroids = cluster_centroids(vectors, k)
        floors = rejection_limits(length_class(counts), (vectors @ centroids.T).max(axis=1))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centroids), "floors": [floors] * len(centroids)})

    chosen = (learn.withColumn("chance", chance("doc_id", 5)).join(sizes, F.col("lang") == F.col("of"))
              .filter(F.col("chance") < texts_per_language / F.col("n")).select("text", "lang", "chance"))
    fitted = (chosen.mapInArrow(_count_vectors, "lang string, chance double, counts array<int>").groupBy("lang")
              .applyInPandas(fit, "lang string, centroid array<float>, floors array<double>").collect())
    fitted.sort(key=lambda r: r["lang"])
    return LanguageModel(idf, [r["lang"] for r in fitted],
                         np.array([r["centroid"] for r in fitted], np.float32).reshape(-1, BUCKETS),
                         np.array([r["floors"] for r in fitted], float).reshape(-1, LENGTHS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to each row.

    Columns of those names are replaced; the others are kept and not looked
    at, but for ``text``.  A text that is null or has no letter is ``und``, as
    is every text if nothing was learned; its score is 0 and it is rejected.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred", "score", "rejected"}
    kept = docs.select(*[F.col(c) for c in docs.columns if c.lower() not in added])

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = sent.value
        names = np.array([*own.languages, UNKNOWN], object)
        floors = np.vstack([own.floors, np.full(LENGTHS, 2.0)])
        for batch in texts:
            best, score, floor = [], [], []
            for counts in trigram_counts(batch.tolist()):
                cosine = np.zeros((len(counts), len(names)), np.float32)
                cosine[:, :-1] = unit_vectors(counts, own.idf) @ own.centroids.T
                cosine[:, -1] = np.where(counts.any(axis=1), -1, 1)
                best.append(np.argmax(cosine, axis=1))
                score.append(np.where(best[-1] < len(own.languages), cosine.max(axis=1), 0))
                floor.append(floors[best[-1], length_class(counts)])
            found = np.concatenate(best) if best else np.zeros(0, int)
            value = np.clip(np.concatenate(score) if score else np.zeros(0), 0, 1).astype(float)
            yield pd.DataFrame({"lang_pred": names[found], "score": value,
                                "rejected": value < (np.concatenate(floor) if floor else np.zeros(0))})

    guess = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    return kept.withColumn("_guess", guess(F.coalesce("text", F.lit("")))).select(*kept.columns, "_guess.*")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
