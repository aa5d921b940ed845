import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tradewatch.llm.simhash import near_duplicates, simhash


def _components(prints, max_bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_links_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=60)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, "  \n", "one", "One", "two words", "x " * 5000, "nbsp stays one word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in near_duplicates(docs, max_bits=5).collect()}
    prints = {i: simhash((t or "").encode(), 3) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    want = _components(prints, 5)
    assert {i: r["component_id"] for i, r in rows.items()} == want
    assert len(set(want.values())) < len(texts) - 20
    assert sorted(i for i, r in rows.items() if r["kept"]) == sorted(set(want.values()))


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The cat  sat\ton THE mat the cat sat"
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] & (2**64 - 1) for r in
              spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 3) == want


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (8, "other words entirely here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("own column"))
    found = near_duplicates(docs).collect()
    assert sorted(str(r["component_id"]) for r in found) == ["3", "3", "3", "8"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_dense_groups_are_linked_whole():
    from tradewatch.llm.simhash import close_pairs, gray_rank
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 5).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 12, (600, 3)).astype(np.uint64)
    prints = np.unique(base[rng.integers(0, 5, 600)] ^ np.bitwise_xor.reduce(flips, axis=1))
    group = rng.integers(0, 3, len(prints))
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    got = {(int(a), int(b)) for left, right in close_pairs(group, prints, 2) for a, b in zip(left, right, strict=True)}
    want = {(i, j) for i, j in combinations(range(len(prints)), 2)
            if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert got == want and len(want) > 500


def test_crowded_nodes_are_divided_without_losing_links(spark):
    from tradewatch.llm.simhash import link_fingerprints
    from tradewatch.operators.components import connected_components
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 3).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 40, (500, 5)).astype(np.uint64)
    prints = np.unique(np.r_[base[rng.integers(0, 3, 500)] ^ np.bitwise_xor.reduce(flips, axis=1), base]).view(np.int64).tolist()
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    want = _components({p: p & (2**64 - 1) for p in prints}, 2)
    want = {frozenset(p for p in prints if want[p] == c) for c in set(want.values())}
    for crowded in (10, 10**6):
        found = {r["node"]: r["component"] for r in connected_components(link_fingerprints(distinct, 2, crowded)).collect()}
        got = {frozenset(p for p in prints if found.get(p, p) == c) for c in {found.get(p, p) for p in prints}}
        assert got == want
    assert 1 < max(map(len, want)) < len(prints)
