"""Text scores against a plain count, and the model's probabilities against their sum."""

import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np

from shoplens.llm import bit_mixing as B
from shoplens.llm import text_scores as T

SCHEMA = "doc_id bigint, text string, word string, n int, held_out string"


def plain(rows: list[tuple]) -> dict:
    """Tokens, known tokens and base score of each made-up document."""
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), ""] for i, text in rows}
    held = {i: i is not None and crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    counts = Counter(w for i, _ in rows if not held[i] for w in words[i])
    total = sum(counts.values())
    return {i: (held[i], len(own), sum(w in counts for w in own), total, sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)) for i, own in words.items()}


def made_up_texts() -> list[tuple]:
    draw = np.random.default_rng(8)
    names = [f"w{i}" for i in range(400)] + ["É", "X y", "A", "a", "b\x00"]
    texts = [" \t\n\r\x0b\x0c"[i % 6].join(draw.choice(names, draw.integers(0, 60))) for i in range(700)]
    return list(enumerate([*texts, None, "", " \n", "long" * 600_000, "many words " * 300_000]))


def test_base_score_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(T, "FREQUENT_SLOTS", 64)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(6)
    found, want = {r["doc_id"]: r for r in T.score_documents(docs).collect()}, plain(rows)
    assert len(found) == len(rows)
    for i, (held, n, known, total, base) in want.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held, n, known, total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_probabilities_add_up_to_one():
    draw = np.random.default_rng(1)
    learner, first = B.Learner(), np.array([0, 70_000])
    for _ in range(3):
        learner.learn(draw.integers(0, 50, 140_000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), first)
    every = np.arange(B.NODES, dtype=np.uint64) << np.uint64(64 - B.BITS)
    for before in (3, 4000):
        slots = np.repeat(B.contexts(np.array([before, before + 1, 0], np.uint64), np.array([0]))[:, 2:], B.NODES, axis=1)
        logs = B.log_probabilities(every, slots, learner.known, learner.mixer)
        assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-4


def test_context_helps_on_texts_held_out(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    held = T.score_documents(docs).filter("held_out").toPandas()
    assert held["score"].sum() > 0.97 * held["base_score"].sum() and held["bits_per_byte"].median() < 4


def test_no_texts_and_repeated_rows(spark):
    assert T.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b", "x", 1, "y")] * 3 + [(None, "a", "x", 1, "y")]
    found = T.score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and len({r["score"] for r in found}) == 2 and {r["train_tokens"] for r in found} == {11}
