"""Near duplicates by SimHash, found with a hierarchical index in Gray order.

A fingerprint is 64 bits, each the majority of its shingles' hash bits.  Two
fingerprints with at most ``max_bits`` differences agree on some of the words
they can be cut into (pigeonhole), so the top nodes of the index are the bit
patterns under masks of such words, and Spark groups fingerprints by them.

Within a top node, fingerprints are sorted by Gray rank, which puts those with
few differences side by side.  Runs of them share many bits: an upper node
keeps that shared pattern and its mask, and two nodes whose patterns already
differ in more than ``max_bits`` places are dropped with all they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.rows import LOWER_BYTES, row_hash, text_bytes
from tradewatch.operators.components import connected_components
from tradewatch.operators.joins import materialize

SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 20_000
CROWDED = 50_000  # fingerprints of one top node that a task takes at once


def simhash(text: bytes, shingle_words: int, seed: int = SEED) -> int:
    """Fingerprint of a text's word shingles as an unsigned number; no words give 0."""
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip((ends - sizes).tolist(), ends[width - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in Gray-code order."""
    rank = fingerprints.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class _Level:
    """Nodes of one level: shared pattern, its mask, and where their children begin."""

    def __init__(self, pattern: np.ndarray, mask: np.ndarray, group: np.ndarray, child: np.ndarray | None) -> None:
        self.pattern, self.mask, self.group, self.child = pattern, mask, group, child

    def parents(self) -> _Level:
        """Runs of up to ``FANOUT`` nodes of one group, each with the bits that all of the run share."""
        starts_group = np.r_[True, self.group[1:] != self.group[:-1]]
        begin = np.flatnonzero(starts_group)
        within = np.arange(len(self.group)) - np.repeat(begin, np.diff(np.r_[begin, len(self.group)]))
        first = np.flatnonzero(within % FANOUT == 0)
        member = np.repeat(first, np.diff(np.r_[first, len(self.group)]))
        differs = np.bitwise_or.reduceat(self.pattern ^ self.pattern[member], first)
        mask = np.bitwise_and.reduceat(self.mask, first) & ~differs
        return _Level(self.pattern[first] & mask, mask, self.group[first], np.r_[first, len(self.group)])


def close_pairs(group: np.ndarray, fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one group at most ``max_bits`` apart; rows sorted by group, then Gray rank."""
    levels = [_Level(fingerprints, np.full(len(group), ~np.uint64(0)), group, None)]
    while len(levels[-1].group) > len(np.unique(levels[-1].group)):
        levels.append(levels[-1].parents())
    roots = np.arange(len(levels[-1].group))
    waiting = [(len(levels) - 1, roots, roots)]
    while waiting:
        depth, left, right = waiting.pop()
        if depth == 0:
            yield left, right
            continue
        if len(left) > PAIRS_AT_ONCE:
            waiting += [(depth, left[i:i + PAIRS_AT_ONCE], right[i:i + PAIRS_AT_ONCE])
                        for i in range(0, len(left), PAIRS_AT_ONCE)]
            continue
        child, below = levels[depth].child, levels[depth - 1]
        a = (child[left][:, None, None] + np.arange(FANOUT)[None, :, None])
        b = (child[right][:, None, None] + np.arange(FANOUT)[None, None, :])
        real = (a < child[left + 1][:, None, None]) & (b < child[right + 1][:, None, None])
        real = real & ((a < b) if depth == 1 else (a <= b))
        a, b = np.broadcast_to(a, real.shape)[real], np.broadcast_to(b, real.shape)[real]
        differing = (below.pattern[a] ^ below.pattern[b]) & below.mask[a] & below.mask[b]
        near = np.bitwise_count(differing) <= max_bits
        if near.any():
            waiting.append((depth - 1, a[near], b[near]))


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair, with all that share their labels, the lowest label among them."""
    while len(a):
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def _link_stars(group: np.ndarray, fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what close pairs connect, at most one per row; pairs are folded into labels as they are found."""
    label = np.arange(len(group))
    for a, b in close_pairs(group, fingerprints, max_bits):
        _join_labels(label, a, b)
    linked = np.flatnonzero(label != np.arange(len(group)))
    return fingerprints[linked], fingerprints[label[linked]]


def _search_nodes(max_bits: int):
    """Links within the top nodes of a partition sorted by node; one node at a time may span batches."""

    def links(node: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[0, (node[1:] != node[:-1]).any(axis=1)])
        crowded = np.bincount(group)[group] > 1
        group, prints = group[crowded], prints[crowded]
        order = np.lexsort((gray_rank(prints), group))
        a, b = _link_stars(group[order], prints[order], max_bits) if len(order) else (prints, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            mask, shared, new = (batch.column(i).to_numpy() for i in range(3))
            node = np.concatenate([node, np.stack([mask, shared], axis=1)])
            prints = np.concatenate([prints, new.view(np.uint64)])
            if len(node):
                ended = (node != node[-1]).any(axis=1)
                if ended.any():
                    yield links(node[ended], prints[ended])
                    node, prints = node[~ended], prints[~ended]
        if len(node):
            yield links(node, prints)

    return run


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with one more word each; the bits it leaves open are cut so that close fingerprints agree on some word."""
    open_bits = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << int(i) for i in word) for word in np.array_split(open_bits, max_bits + 1)]


def _split_crowded(nodes: DataFrame, masks: list[int], max_bits: int, crowded: int) -> DataFrame:
    """``nodes (mask, shared, fingerprint)`` with each one of more than ``crowded`` fingerprints divided by further bits.

    A node with few open bits is small by itself, so this ends after a few rounds, most often the first.
    """
    settled = None
    while any(1 << 64 - m.bit_count() > crowded and 64 - m.bit_count() > max_bits + 1 for m in masks):
        full = materialize(nodes.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > crowded).drop("size"))
        if not full.limit(1).count():
            break
        small = nodes.join(full, ["mask", "shared"], "left_anti").select(nodes.columns)
        settled = small if settled is None else settled.unionByName(small)
        finer = {m: _finer_masks(m, max_bits) for m in masks}
        of_mask = F.create_map(*[c for m, f in finer.items() for c in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(x)).cast("long") for x in f]))])
        nodes = _under_masks(nodes.join(full, ["mask", "shared"], "left_semi"), of_mask[F.col("mask")])
        masks = sorted({x for f in finer.values() for x in f})
    return nodes if settled is None else settled.unionByName(nodes)


def _under_masks(prints: DataFrame, masks: Column) -> DataFrame:
    return prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("shared"), "fingerprint")


def link_fingerprints(distinct: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    The 64 bits are cut into ``max_bits + 2`` words; close fingerprints agree
    on two of them at least, and every choice of two is one mask.  Nodes of more
    than ``crowded`` fingerprints are divided, so that no task gets all of them.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    words = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [a | b for a, b in combinations(words, 2)]
    nodes = _under_masks(distinct, F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))
    placed = _split_crowded(nodes, masks, max_bits, crowded).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return placed.mapInArrow(_search_nodes(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, row_hash, fingerprint, component_id, kept`` for every row of ``docs``.

    Documents are near duplicates when their fingerprints differ in at most
    ``max_bits`` bits, directly or over others; ``component_id`` is the smallest
    id among them, and that row is ``kept``.  Texts without words (NULL, empty,
    blank) have fingerprint 0 and are linked like any other.  A NULL id is
    larger than all others; rows that repeat an id are linked as well.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["doc_id", "row_hash", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_hash(docs.columns).alias("row_hash"),
                         text_bytes(text_col).alias("text"))
    rows = materialize(source.mapInArrow(prints, "doc_id bigint, row_hash bigint, fingerprint bigint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_hash"))
    distinct = materialize(rows.groupBy("fingerprint").agg(first.alias("first")))
    parts = connected_components(link_fingerprints(distinct, max_bits))
    members = materialize(distinct.join(parts, distinct["fingerprint"] == parts["node"], "left")
                          .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"))
    heads = materialize(members.groupBy("component").agg(F.min("first").alias("head")))
    named = materialize(members.join(heads, "component").select("fingerprint", "head"))
    return rows.join(named, "fingerprint").select(
        "doc_id", "row_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("row_hash") == F.col("head.row_hash"))).alias("kept"))
