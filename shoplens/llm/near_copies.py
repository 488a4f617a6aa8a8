"""Join documents whose sets of five-word shingles are alike, and group them.

Two documents link when the Jaccard similarity of their sets is at least
0.75.  Equal sets are first reduced to one representative.  Representatives
meet in tiles: a tile is a size band (similar sets differ by at most a third
in size) together with a hash of three of a document's minimum shingle
hashes.  A pair at the threshold misses all 32 chances to meet with a
probability below 3e-8.  Hashed bitmaps bound the overlap of a pair from
above, and only pairs that can reach the threshold have their sorted shingle
arrays intersected.

Tiles can be very large, as when thousands of near copies meet.  Each member
is therefore compared with one pivot first.  Only tiles whose members are
still in different components afterwards are compared pair by pair, and only
between components, so groups of copies cost a comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.shingles import mix, shingle_sets
from shoplens.llm.storage import join_groups, stored
from shoplens.sources.tables import read_table

PERCENT = 75
ROWS = 32
PER_KEY = 3
WORDS = 16
ROWS_AT_ONCE = 512
# Ids are sent to all executors only up to this number (16 MB).
BROADCAST_IDS = 2_000_000

_FACTORS = mix(np.arange(1, ROWS * PER_KEY + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set ROWS hashes, each of PER_KEY minimum hashes."""
    short = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    lowest = np.empty((len(sets), ROWS * PER_KEY), np.uint64)
    for k, factor in enumerate(_FACTORS):
        lowest[:, k] = np.minimum.reduceat(short * factor, starts)
    keys = np.tile(np.arange(1, ROWS + 1, dtype=np.uint64), (len(sets), 1))
    for k in range(PER_KEY):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lowest[:, k::PER_KEY])
    return keys


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Each bit tells if an odd number of the shingles hash to it."""
    odd = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * WORDS), minlength=64 * WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1] if rows.size else 1, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1).view(np.int64)))


def _texts(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            sets = shingle_sets(_texts(part.column("text")))
            full = np.array([len(s) > 0 for s in sets], bool)
            ids, sets = part.column("doc_id").filter(pa.array(full)), [s for s in sets if len(s)]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     _lists(_keys(sets)), _lists(np.stack([_bitmap(s) for s in sets]))],
                    names=["doc_id", "n", "digest", "keys", "bits"])


def _same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both texts, the pairs that link."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            left, right = (shingle_sets(_texts(part.column(c))) for c in ("text_a", "text_b"))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
            linked = [100 * c >= PERCENT * (len(x) + len(y) - c) for c, x, y in zip(common, left, right)]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _can_link(x: str, y: str) -> Column:
    """False if sizes or bitmaps prove that a pair is below the threshold.

    Each differing bit stands for a shingle that only one of the sets has.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = sum((F.bit_count(F.col(f"{x}.bits")[k].bitwiseXOR(F.col(f"{y}.bits")[k])) for k in range(WORDS)), F.lit(0))
    most = (n + m - apart) / 2
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (100 * most >= PERCENT * (n + m - most))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    # With many ids both sides are shuffled by the id instead.
    needed = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    own = stored(texts.join(needed, "doc_id", "left_semi"), "compared-texts")
    both = (pairs.join(own.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(own.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_same, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links.
    Null texts and texts without words have no shingles and link with nothing.
    Ids are meant to be unique: of rows that repeat one, each text is compared,
    and the id gets the smallest group found.  Rows without an id are left out;
    other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    sketches = stored(texts.mapInArrow(
        _sketch, "doc_id bigint, n bigint, digest binary, keys array<bigint>, bits array<bigint>"), "sketches")
    firsts = stored(sketches.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("size")), "firsts")
    own = sketches.join(firsts.select("id", F.col("digest").alias("of")),
                        (F.col("doc_id") == F.col("id")) & (F.col("digest") == F.col("of")), "left_semi")
    own = stored(own.select(F.col("doc_id").alias("id"), "n", "keys", "bits"), "representatives")
    # Sizes in the ratio of the threshold are in one band or in neighbouring ones.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    tiles = own.select("id", band.alias("band"), F.explode("keys").alias("key")).select(
        "id", F.explode(F.array(F.xxhash64("key", "band"), F.xxhash64("key", F.col("band") + 1))).alias("tile"))
    pivots = tiles.groupBy("tile").agg(F.min("id").alias("pivot"), F.max("id").alias("last"), F.count("*").alias("size"))
    pivots = stored(pivots.filter("pivot < last").drop("last"), "pivots")
    tiles = stored(join_groups(tiles, pivots, "tile"), "tiles")

    first = tiles.filter("id > pivot").groupBy("id").agg(F.min("pivot").alias("pivot"))
    first = stored(_possible(first.select(F.col("pivot").alias("a"), F.col("id").alias("b")), own), "pairs")
    links = stored(_links(first, texts), "links")
    groups = connected_components(links)

    placed = tiles.join(groups, "id", "left").select("tile", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    rest = stored(placed.join(mixed.select("tile"), "tile", "left_semi").join(own.select("id", "n", "bits"), "id"), "mixed-tiles")
    x, y = rest.alias("x"), rest.alias("y")
    pairs = x.join(y, (F.col("x.tile") == F.col("y.tile")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.component") != F.col("y.component")) & _can_link("x", "y"))
    pairs = stored(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs")
    groups = stored(connected_components(links.union(_links(pairs, texts))), "components")

    placed = firsts.join(groups, "id", "left").select("digest", "size", F.coalesce("component", "id").alias("component"))
    found = join_groups(sketches.select("doc_id", "n", "digest"), placed, "digest")
    return (texts.select("doc_id").join(found, "doc_id", "left").groupBy("doc_id")
            .agg(F.coalesce(F.max("n"), F.lit(0)).alias("n_shingles"),
                 F.coalesce(F.min("component"), F.col("doc_id")).alias("component_id")))


def _possible(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """Pairs that sizes and bitmaps don't rule out."""
    sides = own.select("id", "n", "bits")
    both = (pairs.join(sides.alias("y"), F.col("b") == F.col("y.id"))
            .join(sides.alias("x"), F.col("a") == F.col("x.id")))
    return both.filter(_can_link("x", "y")).select("a", "b")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))
