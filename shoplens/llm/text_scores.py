"""Log probabilities of whole texts by a model of the corpus.

A text is its words in lower case and an end.  The base score takes each word
by its smoothed frequency in the corpus.  The model first predicts a word's
bits from the words before it (see ``bit_mixing``), and then the word among
those with the same bits by its frequency.  Both are probabilities over all
known words and one unknown word.

Frequencies of all words are kept as a table.  Only the most frequent word of
each of a fixed number of slots is sent to all tasks; the other words of the
texts meet their frequencies in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bit_mixing as B
from shoplens.llm.language import held_out
from shoplens.llm.shingles import word_hashes
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

FOLDS = 10
PRIOR = 0.1
ROWS_AT_ONCE = 512
# Frequent words sent to all tasks: one for each slot (4 MB in all).
FREQUENT_SLOTS = 1 << 18
# The learned numbers of a task are added up in parts of this many.
PART = 1 << 16
# Tasks whose numbers are first added among themselves.
TASK_GROUPS = 64
_END = np.uint64(0x9D3F5A1C7B2E4680)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each with an end, and where each text begins."""
    words, before = word_hashes([(t or "").encode() for t in texts])
    return np.insert(words, before[1:], _END), before[:-1] + np.arange(len(texts))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _learned(learner: B.Learner) -> np.ndarray:
    """Everything a task has learned as numbers that can be added to those of other tasks."""
    mixer = learner.mixer
    return np.concatenate([x.ravel().astype(np.float32) for x in (
        learner.counts, mixer.hits, mixer.uses, mixer.weights * learner.words, np.array([learner.words]))])


def _model(total: np.ndarray) -> tuple[B.Predictions, B.Mixer]:
    counts, rest = total[:B.KINDS * B.SLOTS], total[B.KINDS * B.SLOTS:]
    levels, mixer = B.BITS * B.LEVELS, B.Mixer.new()
    if rest[-1]:
        mixer.hits, mixer.uses = rest[:levels].reshape(B.BITS, -1), rest[levels:2 * levels].reshape(B.BITS, -1)
        mixer.weights = (rest[2 * levels:-1] / rest[-1]).reshape(mixer.weights.shape).astype(np.float32)
    return B.Predictions(counts), mixer


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of some texts at a time, and in the end the parts of all that was learned."""
    def rows(words: np.ndarray, n: np.ndarray, parts: list[int], values: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(n, pa.int64()), pa.array(parts, pa.int32()), pa.array(values, pa.binary())],
            names=["word", "n", "part", "learned"])

    learner = B.Learner()
    for piece in _slices(batches):
        words, first = tokens(piece.column("text").to_pylist())
        learner.learn(words, first)
        found, n = np.unique(words, return_counts=True)
        yield rows(found, n, [None] * len(found), [None] * len(found))
    if learner.words:
        total = _learned(learner)
        for part, start in enumerate(range(0, len(total), PART)):
            yield rows(np.zeros(1, np.uint64), np.zeros(1, int), [part], [total[start:start + PART].tobytes()])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            own, key = np.frombuffer(row["learned"], np.float64 if row["wide"] else np.float32), (row["part"], row["of"])
            total[key] = total[key] + own if key in total else own.astype(np.float64)
    for (part, of), own in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([of], pa.int32()), pa.array([True]),
                                          pa.array([own.tobytes()], pa.binary())], names=["part", "of", "wide", "learned"])


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of what all tasks have learned, first within groups of tasks."""
    schema = "part int, of int, wide boolean, learned binary"
    rows = parts.select("part", F.pmod(F.xxhash64("learned"), F.lit(TASK_GROUPS)).cast("int").alias("of"), F.lit(False).alias("wide"), "learned")
    rows = rows.repartition("part", "of").mapInArrow(_sums, schema).withColumn("of", F.lit(0))
    found = rows.repartition("part").mapInArrow(_sums, schema).orderBy("part").collect()
    if not found:
        return _learned(B.Learner()).astype(np.float64)
    return np.concatenate([np.frombuffer(r["learned"], np.float64) for r in found])


def _slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(FREQUENT_SLOTS - 1))


class TextModel:
    """Word frequencies and bit predictions learned from a table of texts."""

    def __init__(self, texts: DataFrame):
        """Learn from all rows of ``texts`` that have a column ``text``; a null text is empty."""
        found = stored(texts.select("text").mapInArrow(_learn, "word bigint, n bigint, part int, learned binary"), "learned-texts")
        self.counts = stored(found.filter("part is null").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        self.predictions, self.mixer = _model(_added(found.filter("part is not null")))
        # Words and different words for each pattern of bits.
        self.words, self.different = np.zeros((2, B.NODES))
        bits = F.shiftrightunsigned("word", 64 - B.BITS).alias("bits")
        for r in self.counts.groupBy(bits).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
            self.words[r["bits"]], self.different[r["bits"]] = r["n"], r["v"]
        self.frequent, self.frequencies = np.zeros(FREQUENT_SLOTS, np.uint64), np.zeros(FREQUENT_SLOTS)
        best = self.counts.groupBy(_slot(F.col("word")).alias("slot")).agg(F.max(F.struct("n", "word")).alias("best"))
        for batch in best.select("slot", "best.*").toArrow().to_batches():
            slots = batch.column("slot").to_numpy()
            self.frequent[slots] = batch.column("word").to_numpy().view(np.uint64)
            self.frequencies[slots] = batch.column("n").to_numpy()

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

        Scores are decimal logarithms of probabilities.  A null text is empty
        and consists of its end alone.  Repeated rows and rows without an id
        each get a row; columns other than ``doc_id``, ``text`` and
        ``held_out`` are ignored.
        """
        sent = docs.sparkSession.sparkContext.broadcast(
            (self.predictions, self.mixer, self.words, self.different, self.frequent, self.frequencies))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            predictions, mixer, words_by_bits, different, frequent, frequencies = sent.value
            among = np.log10(words_by_bits + PRIOR * (different + 1))
            logs = np.log10(frequencies + PRIOR)
            for piece in _slices(batches):
                texts = piece.column("text").to_pylist()
                words, first = tokens(texts)
                slots = (words & np.uint64(FREQUENT_SLOTS - 1)).astype(np.int64)
                known = (frequent[slots] == words) & (frequencies[slots] > 0)
                model = B.log_probabilities(words, B.contexts(words, first), predictions, mixer) / np.log(10) - among[B.word_bits(words)]
                rest = np.flatnonzero(~known)
                offsets = np.searchsorted(rest, np.append(first, len(words))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("held_out"), pa.array(np.diff(np.append(first, len(words)))),
                     pa.array(np.add.reduceat(known.astype(np.int64), first)),
                     pa.array(np.add.reduceat(np.where(known, logs[slots], 0), first)), pa.array(np.add.reduceat(model, first)),
                     pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[rest].view(np.int64)))],
                    names=["doc_id", "held_out", "n_tokens", "n_frequent", "logs", "model", "bytes", "rest"])

        scanned = docs.select("doc_id", "held_out", "text").mapInArrow(
            scan, "doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, logs double, model double, bytes bigint, rest array<bigint>")
        scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned-texts")
        of = scanned.select("row", F.explode("rest").alias("word")).join(self.counts, "word", "left").groupBy("row").agg(
            F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(PRIOR))).alias("rare_logs"))
        total, different = int(self.words.sum()), int(self.different.sum())
        logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
        score = logs + F.col("model")
        return scanned.drop("rest").join(of, "row", "left").select(
            "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (logs - F.col("n_tokens") * float(np.log10(total + PRIOR * (different + 1)))).alias("base_score"), score.alias("score"),
            F.when(F.col("bytes") > 0, -score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of the documents and score all of them."""
    docs = docs.select("doc_id", "text", held_out(folds=FOLDS).alias("held_out"))
    return TextModel(docs.filter(~F.col("held_out"))).score(docs)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))
