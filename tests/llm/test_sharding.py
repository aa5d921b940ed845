from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradewatch.llm.sharding import assign_shards, plan_loads, ring_points


def _walk(keys, positions, owners, shards):
    """The plan's rule, one document at a time: own documents in ring order, then the overflow clockwise."""
    total = len(keys)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    arc = np.searchsorted(positions, keys) % len(positions)
    order = sorted(range(total), key=lambda i: keys[i])
    place, over = {}, []
    for a in range(len(positions)):
        for i in (i for i in order if arc[i] == a):
            if room[owners[a]]:
                room[owners[a]] -= 1
                place[i] = owners[a]
            else:
                over.append(i)
    return place, over, room


def test_every_shard_has_its_share_and_only_overflow_leaves_its_owner(spark):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id").withColumn("h", F.xxhash64("doc_id"))
    rows = assign_shards(docs, 7, per_shard=16).collect()
    load = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 and sorted(load) == list(range(7)) and max(load.values()) - min(load.values()) <= 1
    for s in load:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(load[s]))
    positions, owners = ring_points(7, 16)
    home = owners[np.searchsorted(positions, [r["h"] for r in rows]) % len(positions)]
    moved = sum(h != r["shard"] for h, r in zip(home, rows, strict=True))
    over = sum(max(0, n - load[s]) for s, n in Counter(home.tolist()).items())
    assert moved <= over + 7


def test_slack_moves_fewer_documents():
    rng = np.random.default_rng(0)
    _, owners = ring_points(20, 32)
    counts = rng.poisson(50, len(owners))
    moved = []
    for slack in (0.0, 0.05, 0.5):
        first, shard, slot = plan_loads(counts, owners, 20, slack)
        size = np.diff(np.append(first, counts.sum()))
        home = owners[np.searchsorted(np.cumsum(counts), first, side="right")]
        moved.append(size[home != shard].sum())
        load = np.bincount(shard, size, minlength=20)
        assert load.sum() == counts.sum() and load.max() <= np.ceil(counts.sum() * (1 + slack) / 20)
    assert moved[0] > moved[1] > moved[2] == 0


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(None, "a")] * 5 + [(1, "b")] * 30 + [(2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, shard_name string")
    load = Counter(r["shard"] for r in assign_shards(docs, 4).collect())
    assert sum(load.values()) == 36 and set(load.values()) == {9}
    assert assign_shards(docs.limit(0), 4).count() == 0
