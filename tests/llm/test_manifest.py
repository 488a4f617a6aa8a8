"""Manifests against a plain recursive version; all documents are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest as M

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, row string, tree int, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes and each node's siblings on the way to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            siblings[i] += [n for k, n in enumerate(nodes) if k // 3 == p // 3 and k != p]
        nodes, at = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], [p // 3 for p in at]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    own = [climb([leaf(r) for r in tree]) for tree in trees]
    root, above = climb([subroot for subroot, _ in own])
    return {(r[0], leaf(r), subroot, root, digest(*below, *top))
            for tree, (subroot, siblings), top in zip(trees, own, above) for r, below in zip(tree, siblings)}


def documents() -> list[tuple]:
    rows = [(i * 7 % 1009, source, "en", i, f"text {i}\né", "x", 1, "y")
            for source, n in [("b", 300), ("é", 1), ("", 3), ("a", 82), ("Z", 4), (None, 10)] for i in range(n)]
    odd = [(5000, None, None, None, None), (5001, "a", None, None, ""), (None, "a", "en", 1, "without an id"), (5002, "b", "en", 3, "1:a")]
    return [*rows, *[(*r, "x", 1, "y") for r in odd], rows[0], rows[0]]


def test_digests_equal_a_plain_version(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = M.check_copies(docs, F.col("text")).collect()
    assert len(found) == len(rows) and all(r["verified"] for r in found)
    assert {(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == expected(rows)


def test_changed_copies_are_found(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    copied = F.when(F.col("doc_id") % 2 == 0, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    for r in M.check_copies(docs, copied).collect():
        changed = r["doc_id"] is not None and r["doc_id"] % 2 == 0 and r["doc_id"] < 5000
        assert r["verified"] != changed and (r["folded_root"] == r["root"]) == r["verified"]


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_rows(spark, n):
    rows = documents()[:n]
    found = M.check_copies(spark.createDataFrame(rows, SCHEMA), F.col("text")).collect()
    assert {(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == (expected(rows) if n else set())
