"""A Merkle manifest of documents, kept as a persistent tree.

Every source is a tree over its documents in id order, and a last tree joins
the sources.  A node is the hash of up to 16 below it.  A changed document
makes a new version of the tree that copies its ancestors only and shares all
other nodes, so a version costs one path and shows the root it would have.

Nodes are handled in aligned blocks of 4,096, three levels high.  One task
hashes a block; what is left of all blocks is the next, 4,096 times smaller
table.  Paths come back down the same way, so no task holds a whole tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.joins import materialize
from tradewatch.operators.numbering import number_rows

FANOUT = 16
BLOCK_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def leaf_hash(text: str | Column = "text") -> Column:
    """Hash of a document's fields, each with its length in bytes, so no two documents share an input."""
    columns = [F.col(c).cast("string") for c in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in columns]), 256)


def grow_block(nodes: list[str], height: int, whole_tree: bool) -> list[list[str]]:
    """A block's nodes level by level; a block that is a whole tree ends at its root."""
    levels = [nodes]
    while len(levels) <= height and not (whole_tree and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def block_path(levels: list[list[str]], at: int) -> list[str]:
    """What stands left and right of a node and its ancestors, up to the top of the block."""
    path = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        path += ["".join(level[first:at]), "".join(level[at + 1:first + FANOUT])]
        at //= FANOUT
    return path


def copy_path(node: str, path: list[str]) -> str:
    """Root of the version in which ``node`` stands at the bottom of ``path``."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        node = digest(left + node + right)
    return node


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("at", height * (FANOUT.bit_length() - 1)))


def _sorted_block(table: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    table = table.sort_by("at")
    return table, grow_block(table["node"].to_pylist(), height, table["size"][0].as_py() <= FANOUT ** height)


def _raise_block(table: pa.Table, height: int) -> pa.Table:
    table, levels = _sorted_block(table, height)
    size = -(-table["size"][0].as_py() // FANOUT ** height)
    return pa.table({"tree": table["tree"][:1], "at": table["block"][:1], "node": [levels[-1][0]], "size": [size]})


def _grow(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The levels ``(tree, at, node, size)`` from ``nodes`` up to one node a tree, a block apart each."""
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = _blocks(levels[-1].select("tree", "at", "node", "size"), height)
        levels.append(materialize(below.groupBy("tree", "block").applyInArrow(
            lambda block: _raise_block(block, height), "tree bigint, at bigint, node string, size bigint")))
    return levels


def _lower_paths(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Paths of a block's nodes to the root: within the block, then the block's own."""
    nodes, levels = _sorted_block(nodes, height)
    rest = above["path"][0].as_py()
    return pa.table({"tree": nodes["tree"], "at": nodes["at"],
                     "path": pa.array([block_path(levels, i) + rest for i in range(len(nodes))], pa.list_(pa.string()))})


def _prove_leaves(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Proof of each leaf, and the root of the version that its changed document would make."""
    nodes, levels = _sorted_block(nodes, height)
    rest = above["path"][0].as_py()
    ending = "".join(rest)
    whole = copy_path(levels[-1][0], rest)
    proofs, roots = [], []
    for i, changed in enumerate(nodes["changed"].to_pylist()):
        path = block_path(levels, i)
        proofs.append(digest("".join(path) + ending))
        roots.append(copy_path(changed, path + rest) if changed else whole)
    return pa.table({"doc_id": nodes["doc_id"], "tree": nodes["tree"], "leaf": nodes["node"],
                     "proof_sha256": proofs, "folded_root": roots})


def _meet(nodes: DataFrame, above: DataFrame, height: int, fill, schema: str) -> DataFrame:
    """Every block of ``nodes`` with the path of the node it became."""
    blocks, parents = _blocks(nodes, height), above.withColumnRenamed("at", "block")
    return blocks.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block")).applyInArrow(
        lambda block, path: fill(block, path, height), schema)


def _descend(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Paths of the second-lowest level, given those of the highest."""
    for nodes in levels[-2:0:-1]:
        above = materialize(_meet(nodes.select("tree", "at", "node", "size"), above, height, _lower_paths,
                                  "tree bigint, at bigint, path array<string>"))
    return above


def verify_documents(docs: DataFrame, changed_text: Column, height: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``changed_text`` is each document's text as found now.  ``folded_root`` is
    the root of the version with that text and all other documents unchanged;
    ``verified`` tells whether it is still the manifest's root.

    NULL fields have a hash input of their own.  A NULL source is a tree like
    any other and comes first, a NULL id comes first in its tree.  Rows that
    repeat an id are leaves of their own, in the order of their hashes.  No
    documents give no rows, and columns beyond the hashed ones don't matter.
    ``height`` is how many levels a task hashes at once.
    """
    changed = F.when(~changed_text.eqNullSafe(F.col("text")), leaf_hash(changed_text))  # NULL: as it was
    hashed = docs.select("doc_id", "source", leaf_hash().alias("node"), changed.alias("changed"))
    ranked = number_rows(hashed, ["source", "doc_id", "node", "changed"], "rank")
    trees = materialize(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")))
    same = ranked["source"].eqNullSafe(trees["source"])
    leaves = materialize(ranked.join(trees, same).select("doc_id", "tree", (F.col("rank") - F.col("tree")).alias("at"),
                                                         "node", "changed", "size"))
    levels = _grow(leaves, height)
    subroots = levels[-1].select("tree", F.col("node").alias("subroot"))

    ordered = number_rows(subroots, ["tree"], "place")
    sources = trees.count()
    top = _grow(materialize(ordered.select(F.lit(-1).cast("long").alias("tree"), F.col("place").alias("at"),
                                           F.col("subroot").alias("node"), F.lit(sources).cast("long").alias("size"))), height)
    end = F.array().cast("array<string>").alias("path")
    summit = top[-1].select("tree", "at", end)
    if len(top) > 1:  # several sources: their paths through the last tree
        summit = _meet(top[0], _descend(top, summit, height), height, _lower_paths, "tree bigint, at bigint, path array<string>")
    above = materialize(ordered.join(summit.select(F.col("at").alias("place"), "path"), "place")
                        .select("tree", F.lit(0).cast("long").alias("at"), "path"))
    root = top[-1].first()
    proved = _meet(leaves, _descend(levels, above, height), height, _prove_leaves,
                   "doc_id bigint, tree bigint, leaf string, proof_sha256 string, folded_root string")
    root_hash = F.lit(root["node"] if root else None)
    return proved.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", root_hash.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root_hash).alias("verified"))
