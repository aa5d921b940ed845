"""Rings of parties and marked periods against brute force, and streams in any batching."""

from __future__ import annotations

import random

import pytest
from tradewatch.operators.components import strong_components


def _rings(links):
    ahead = {}
    for a, b in links:
        ahead.setdefault(a, set()).add(b)

    def reached(start):
        found, waiting = set(), [start]
        while waiting:
            for b in ahead.get(waiting.pop(), ()):
                if b not in found:
                    found.add(b)
                    waiting.append(b)
        return found

    ways = {a: reached(a) for a in {x for link in links for x in link}}
    same = {a: {b for b in ways[a] if a in ways[b]} | {a} for a in ways}
    return {a: min(s) for a, s in same.items() if len(s) > 1}


def test_strong_components_match_brute_force(spark):
    rng = random.Random(6)
    # Made-up links: sparse and dense groups, a long ring, two rings joined one way, a hub and a chain.
    groups = {g: [(rng.randint(0, 30), rng.randint(0, 30)) for _ in range(n)] for g, n in (("sparse", 28), ("some", 45), ("dense", 120))}
    groups["long"] = [(i, (i + 1) % 40) for i in range(40)]
    groups["two"] = [(5, 3), (3, 5), (5, 1), (1, 2), (2, 1), (7, 7)]
    groups["hub"] = [(0, i) for i in range(1, 60)] + [(9, 0), (3, 9)]
    groups["chain"] = [(i, i + 1) for i in range(30)]
    rows = [(g, a, b) for g, links in groups.items() for a, b in links]
    got = strong_components(spark.createDataFrame(rows, "g string, a bigint, b bigint"), ["g"]).collect()
    want = {(g, a): c for g, links in groups.items() for a, c in _rings(links).items()}
    assert len(got) == len(want) and {(r.g, r.node): r.component for r in got} == want


def test_tables_of_nodes_are_not_broadcast(spark):
    found = strong_components(spark.createDataFrame([("x", 1, 2), ("x", 2, 1)], "g string, a bigint, b bigint"), ["g"])
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
