"""Byte-level BPE encoding and decoding of whole documents with a local rank file.

The rank file is read once on the driver (its size is that of a vocabulary,
about a megabyte) and sent to the executors.  Long texts are cut where the
split pattern always starts a new piece, which is where white space follows
another character, so the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 100_000
LONG_SPACE = 10_000
ROWS_OUT = 256

_boundary = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
_long_space = regex.compile(r"\p{White_Space}{%d,}+" % LONG_SPACE)


def pieces(text: str, chunk: int = CHUNK) -> Iterator[tuple[str, bool]]:
    """Parts of a text that encode separately to the ids of the whole; True marks a single piece.

    A very long run of white space is a single piece but for its last
    character, which may belong to the word after it.
    """
    at = 0
    while at < len(text):
        run = _long_space.search(text, at) if len(text) - at >= LONG_SPACE else None
        stop = run.start() if run else len(text)
        while at < stop:
            cut = _boundary.search(text, at + chunk, stop) if stop - at > chunk else None
            end = cut.start() if cut else stop
            yield text[at:end], False
            at = end
        if run:
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield text[at:end], True
            at = end


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.words = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.single = tiktoken.Encoding("single", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join((self.single if one else self.words).encode_to_numpy(part).astype("<u4").tobytes()
                        for part, one in pieces(text))

    def decode(self, ids: bytes) -> bytes:
        return self.words.decode_bytes(memoryview(ids).cast("I").tolist())


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_path: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """Token ids of every whole text, and the bytes that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` (binary, little-endian
    unsigned 32-bit) and ``decoded`` (binary), a row for each input row;
    other columns are left out.  A null or empty text has no tokens.  Special
    tokens are never produced: their strings are ordinary text.  ``rank_path``
    defaults to the byte-level file in the folder TOKENIZER_DIR.
    """
    with open(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = [own.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([own.decode(x) for x in ids], pa.binary())],
                    names=["doc_id", "n_tokens", "token_ids", "decoded"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, n_tokens bigint, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    tokens = encode_documents(read_table(spark, data_dir, "documents"))
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
