"""A Merkle manifest of a dataset: one digest for everything, and a short proof for each row.

Every document is a leaf.  The leaves of a source, ordered by id, form a tree
in which up to three neighbours share a parent; the sources' roots form a
tree of the same kind.  A change anywhere changes the root, and a document is
checked against the root with the digests beside its way up alone.

Only the leaves and every fourth level of a tree are stored.  The levels
between are made again when proofs are written: each stored node stands for a
subtree of at most 81 nodes of the stored level below, which is small enough
to be rebuilt in one row, read for the proofs of its members, and dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.operators.ranking import global_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
STORED_EVERY = 4
SUBTREE = FAN**STORED_EVERY
PROOF = "array<struct<before:string,after:string>>"


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields; ``text=...`` puts another value in a field's place.

    A field counts as its length in bytes, a colon and its value, or as ``-`` if it is null.
    """
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return _digest(F.concat(*map(field, FIELDS)))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN))
    return F.transform(runs, lambda at: _digest(F.array_join(F.slice(nodes, at, F.lit(FAN)), "")))


def _subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a stored level by subtree, with all levels of the subtree from them to its root.

    The last subtree of a tree ends where a single node remains.
    """
    nodes = level.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("subtree")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
    ends = F.col("size") <= SUBTREE

    def higher(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(ends & (F.size(top) == 1), levels).otherwise(F.concat(levels, F.array(_parents(top))))

    steps = F.sequence(F.lit(1), F.lit(STORED_EVERY))
    return nodes.withColumn("levels", F.aggregate(steps, F.array(F.transform("nodes", lambda n: n["digest"])), higher))


def _stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every fourth level above, until each tree has one node."""
    levels = [nodes]
    while not levels[-1].filter("size > 1").isEmpty():
        above = _subtrees(levels[-1]).select(
            "tree", F.col("subtree").alias("position"), F.ceil(F.col("size") / SUBTREE).alias("size"),
            F.element_at(F.element_at("levels", -1), 1).alias("digest"), F.lit(None).cast("boolean").alias("row"))
        levels.append(stored(above, "tree-level"))
    return levels


def _beside(position: Column) -> Column:
    """What stands before and after a node on each level of its subtree but the last."""
    steps = []
    for k in range(STORED_EVERY):
        nodes, at = F.get("levels", F.lit(k)), F.floor(position % SUBTREE / FAN**k).cast("int")
        place = at % FAN
        before = F.array_join(F.slice(nodes, at - place + 1, place), "")
        after = F.array_join(F.slice(nodes, at + 2, FAN - 1 - place), "")
        steps.append(F.when(F.size("levels") > k + 1, F.struct(before.alias("before"), after.alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest level with their proofs; ``above`` has the proof of each tree's root (``tree``, ``proof``)."""
    above = above.withColumn("subtree", F.lit(0).cast("bigint"))
    for level in reversed(levels[:-1]):
        nodes = F.transform("nodes", lambda n: F.struct(
            n["position"].alias("subtree"), n["digest"].alias("digest"), n["row"].alias("row"),
            F.concat(_beside(n["position"]), F.col("proof")).alias("proof")))
        above = _subtrees(level).join(above.select("tree", "subtree", "proof"), ["tree", "subtree"]).select("tree", F.inline(nodes))
    return above if len(levels) > 1 else levels[0].join(above.select("tree", "proof"), "tree")


def with_manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row, and the columns named in ``keep``.

    ``subroot`` is the root of the row's source and ``root`` that of the whole
    table.  ``proof`` lists, level by level up to the root, the digests before
    and after the node on the way, each side joined to one text.

    Rows without a source form a tree of their own, which comes first.  Null
    fields have their own mark, so a null text differs from an empty one.
    Repeated rows are leaves of their own; rows with the same id are ordered by
    digest.  Other columns are ignored.  An empty table has an empty result.
    """
    leaves = stored(docs.select("source", "doc_id", leaf_digest().alias("digest"), F.struct("doc_id", *keep).alias("row")), "leaves")
    leaves = global_row_number(leaves, [F.col("source"), F.col("doc_id"), F.col("digest")], "at", 0)
    trees = leaves.groupBy(F.col("source").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    trees = stored(global_row_number(trees, [F.col("first")], "tree", 0), "trees")
    nodes = leaves.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("first")).alias("position"), "size", "digest", "row")
    levels = _stored_levels(stored(nodes, "tree-leaves"))

    roots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("position"), F.lit(trees.count()).alias("size"),
                              "digest", F.col("tree").alias("row"))
    top = _stored_levels(roots)
    root = top[-1].first()
    start = docs.sparkSession.createDataFrame([(0, [])], f"tree int, proof {PROOF}")
    roots = _with_proofs(top, start).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "proof")
    roots = stored(roots, "source-proofs")
    return (_with_proofs(levels, roots).join(roots.select("tree", "subroot"), "tree")
            .select("row.doc_id", F.col("digest").alias("leaf"), "subroot",
                    F.lit(root and root["digest"]).cast("string").alias("root"), "proof", *[f"row.{c}" for c in keep]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's only if nothing was changed."""
    return F.aggregate(proof, leaf, lambda node, step: _digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof."""
    return _digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def check_copies(docs: DataFrame, copied_text: Column) -> DataFrame:
    """Check a received copy of each document against the manifest of the originals.

    ``copied_text`` is the text as received.  Adds to the manifest's digests
    ``proof_sha256``, ``folded_root`` and ``verified``.
    """
    own = docs.select(*FIELDS, leaf_digest(text=copied_text).alias("received"))
    return with_manifest(own, keep=["received"]).withColumn("folded_root", folded_root(F.col("received"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
