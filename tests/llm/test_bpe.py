"""Token ids against the tokeniser run on uncut texts."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from shoplens.llm import bpe as B


@pytest.fixture(scope="module")
def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], B.RANK_FILE)


@pytest.fixture(scope="module")
def plain(rank_path):
    with open(rank_path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    draw = random.Random(4)
    parts = ["a", "the ", " ", "\n", "\t", "é", " ", " ", "'s", "'", "1", "12", "😀", "<|endoftext|>", "!!", "  ", "\x1f", "\x85", "中文"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(800)] + [
        " " * 30_000 + "a", "a" * 50_000, " " * 20_000, "\n" * 15_000 + " x", "word " * 60_000]


@pytest.mark.parametrize("chunk", [7, B.CHUNK])
def test_parts_encode_like_the_whole(rank_path, plain, chunk):
    with open(rank_path, "rb") as f:
        codec = B.codec(f.read(), B.PATTERN)
    for text in odd_texts():
        if chunk < 100 < len(text) > 10_000:
            continue
        parts = [(codec.single if one else codec.words).encode_ordinary(p) for p, one in B.pieces(text, chunk)]
        assert [i for p in parts for i in p] == plain.encode_ordinary(text)


def test_every_row_is_encoded_and_decoded(spark, plain):
    texts = [*odd_texts()[-40:], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a b"), (0, "again")], "doc_id bigint, text string").selectExpr("*", "1 as n_tokens")
    found = B.encode_documents(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "a b" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        if r["doc_id"] != 0:
            assert np.frombuffer(r["token_ids"], "<u4").tolist() == plain.encode_ordinary(text)
            assert bytes(r["decoded"]) == text.encode() and r["n_tokens"] == len(r["token_ids"]) // 4


def test_no_documents(spark):
    assert B.encode_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
