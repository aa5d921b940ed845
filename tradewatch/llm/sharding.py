"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring of hash values, and a document belongs
to the first point at or after its own.  No shard takes more than its share:
what a full shard cannot take walks on clockwise to the next shard with room.

The walk runs over counts, one per arc of the ring, so its cost depends on the
number of points only.  Documents find their place from their rank on the ring.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.numbering import look_up_ranges, number_rows

POINTS_PER_SHARD = 128


def ring_points(shards: int, per_shard: int = POINTS_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """Ring positions in rising order and the shard of each; a shard's points never move."""
    points = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{v}".encode(), digest_size=8).digest(), "big", signed=True), s)
                    for s in range(shards) for v in range(per_shard))
    return np.array([p for p, _ in points]), np.array([s for _, s in points])


def plan_loads(counts: np.ndarray, owners: np.ndarray, shards: int, slack: float = 0.0,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the documents of every arc, given their counts in ring order.

    Returns ranges over the documents' ranks on the ring: first rank, shard and
    first slot.  With ``slack`` 0 the loads differ by at most one document;
    with more, shards may exceed the mean by that share and fewer documents move.
    """
    total = int(counts.sum())
    if slack:
        room = [int(np.ceil(total * (1 + slack) / shards))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    ranges, over = [], []
    first = np.concatenate([[0], np.cumsum(counts)])
    for arc, shard in enumerate(owners):  # own documents first
        takes = min(int(counts[arc]), room[shard])
        if takes:
            ranges.append((int(first[arc]), int(shard), filled[shard]))
        room[shard] -= takes
        filled[shard] += takes
        if takes < counts[arc]:
            over.append((arc, int(first[arc]) + takes, int(counts[arc]) - takes))
    moving: list[tuple[int, int]] = []
    waiting = dict((arc, (start, n)) for arc, start, n in over)
    for step in range(2 * len(owners)):  # two turns: all that overflow pass every point
        arc = step % len(owners)
        shard = int(owners[arc])
        while moving and room[shard]:
            start, n = moving.pop(0)
            takes = min(n, room[shard])
            ranges.append((start, shard, filled[shard]))
            room[shard] -= takes
            filled[shard] += takes
            if takes < n:
                moving.insert(0, (start + takes, n - takes))
        if arc in waiting:
            moving.append(waiting.pop(arc))
    ranges.sort()
    columns = np.array(ranges, dtype=np.int64).reshape(-1, 3).T
    return columns[0], columns[1], columns[2]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", slack: float = 0.0,
                  per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... within the shard) to every row.

    Pass narrow rows: they are sorted along the ring once.  Rows with a NULL or
    repeated id share a ring point and still spread over shards once one is full;
    an empty table stays empty.
    """
    positions, owners = ring_points(shards, per_shard)
    ring = docs.withColumn("_ring", F.xxhash64(id_col))
    ranked = number_rows(ring, ["_ring", *docs.columns], "_rank")

    # How many documents lie on each arc: at most one row per ring point comes back.
    arcs = look_up_ranges(ranked.select("_ring"), "_ring", np.concatenate([[np.iinfo(np.int64).min], positions + 1]),
                          {"arc": np.arange(len(positions) + 1) % len(positions)})
    low = F.col("_ring") <= F.lit(int(positions[0]))
    counts = np.zeros(len(positions), np.int64)
    last = 0  # documents after the last point belong to the first one, but rank last
    for r in arcs.groupBy("arc", low.alias("low")).count().collect():
        if r["arc"] == 0 and not r["low"]:
            last = r["count"]
        else:
            counts[r["arc"]] += r["count"]
    first, shard, slot = plan_loads(np.append(counts, last), np.append(owners, owners[0]), shards, slack)
    if not len(first):
        first, shard, slot = (np.zeros(1, np.int64),) * 3
    placed = look_up_ranges(ranked.drop("_ring"), "_rank", first, {"shard": shard, "_slot": slot, "_first": first})
    return placed.select(*docs.columns, F.col("shard").cast("int").alias("shard"),
                         (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
