import random

import numpy as np
from pyspark.sql import functions as F

from tradewatch.operators.components import connected_components
from tradewatch.operators.numbering import look_up_ranges, number_rows


def _by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        if start in out:
            continue
        stack = [start]
        while stack:
            n = stack.pop()
            if n not in out:
                out[n] = start
                stack.extend(near[n])
    return out


def test_components_match_graph_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(260)]
    links += [(1000 + i, 1001 + i) for i in range(60)]  # a long chain
    links += [(2000, 2001 + i) for i in range(80)] + [(5000, 5000), (7, 7)]
    df = spark.createDataFrame([*links, links[0], (None, 4)], "a bigint, b bigint")
    got = connected_components(df).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == _by_search(links)


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 100).alias("k"), "id").repartition(7)
    rows = sorted(number_rows(df, ["k", "id"]).collect(), key=lambda r: r["row_number"])
    assert [r["row_number"] for r in rows] == list(range(5000))
    assert [(r["k"], r["id"]) for r in rows] == sorted((r["k"], r["id"]) for r in rows)


def test_ranges_cover_their_numbers(spark):
    df = look_up_ranges(spark.range(10), "id", np.array([0, 4, 9]), {"at": np.array([5, 6, 7])})
    assert [r["at"] for r in sorted(df.collect())] == [5] * 4 + [6] * 5 + [7]
