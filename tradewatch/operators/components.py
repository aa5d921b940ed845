"""Connected components of link tables, as rounds of joins and aggregates.

For links that point both ways, each round connects every node's larger neighbours to its smallest one, then
every node and its smaller neighbours to the smallest of them.  Chains shrink
by about half a round, and components end as stars around their smallest node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.joins import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links ``(a, b)`` with ``a > b``.

    Minima are partial aggregates written as a table of their own, so that the
    join after them is a plain shuffle join whose hot nodes Spark can split.
    """
    around = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        around = around.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    lowest = materialize(around.groupBy("node").agg(F.min("near").alias("low"))
                         .withColumn("low", F.least("low", "node")))
    joined = around.join(lowest, "node")
    if large:
        moved = joined.filter(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("near").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))))
    return materialize(moved.filter(F.col("a") > F.col("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a bigint, b bigint)``.

    ``component`` is the smallest node reachable.  Links may repeat, point
    either way or join a node to itself; links with a NULL end are ignored.
    """
    nodes = links.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = materialize(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    selves = links.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    now = links.filter(F.col("a") > F.col("b"))
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(seen) == mark or not seen[0]:
            break
        mark = tuple(seen)
        now = _star(_star(now, large=True), large=False)
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node")).unionByName(selves).distinct()
    alone = roots.join(found.select("node"), "node", "left_anti")
    return found.unionByName(alone.select("node", F.col("node").alias("component")))


def _lowest_source(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """``(group, node, low)``: the smallest node that leads to each node, itself included.

    Besides what its neighbours know, a node takes over what is known of its
    own lowest source, so ways are covered in steps that double.
    """
    key = [*group, "node"]
    ends = links.select(*group, F.col("a").alias("node")).unionByName(links.select(*group, F.col("b").alias("node")))
    low, mark = materialize(ends.distinct().withColumn("low", F.col("node"))), None
    while True:
        heard = links.join(low.withColumnRenamed("node", "a").hint("merge"), [*group, "a"]).select(*group, F.col("b").alias("node"), "low")
        near = materialize(heard.unionByName(low).groupBy(*key).agg(F.min("low").alias("low")))
        further = near.select(*group, F.col("node").alias("low"), F.col("low").alias("lower"))
        low = materialize(near.join(further.hint("merge"), [*group, "low"]).select(*key, F.col("lower").alias("low")))
        seen = low.agg(F.bit_xor(F.xxhash64(*key, "low"))).first()[0]
        if seen == mark:
            return low
        mark = seen


def strong_components(links: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group, node, component)`` for the nodes of ``links (group, a, b)`` that lie on a circle.

    Links lead from ``a`` to ``b`` and stay within their group.  Two nodes are
    in one component when each leads to the other; ``component`` is its
    smallest node.  In each round every node learns the smallest node that
    leads to it and the smallest one it leads to.  Where they agree a component
    is found; nodes that differ in either are never in one, so only links
    between equal ones go on.

    Tables of nodes compress so well that Spark would broadcast millions of
    rows, by the size of their files: their joins are merge joins.
    """
    names = [*group, "node"]
    left = materialize(links.filter(F.col("a") != F.col("b")).select(*group, "a", "b").distinct())
    found = None
    while left.limit(1).count():
        back = left.select(*group, F.col("b").alias("a"), F.col("a").alias("b"))
        labels = materialize(_lowest_source(left, group).withColumnRenamed("low", "source")
                             .join(_lowest_source(back, group).withColumnRenamed("low", "target").hint("merge"), names))
        whole = labels.filter(F.col("source") == F.col("target")).select(*names, F.col("source").alias("component"))
        found = whole if found is None else found.unionByName(whole)
        open_nodes = labels.filter(F.col("source") != F.col("target"))
        start = open_nodes.withColumnRenamed("node", "a")
        end = open_nodes.withColumnRenamed("node", "b")
        left = materialize(left.join(start.hint("merge"), [*group, "a"]).join(end.hint("merge"), [*group, "b", "source", "target"]).select(*group, "a", "b"))
    if found is None:
        return left.select(*group, F.col("a").alias("node"), F.col("b").alias("component"))
    sizes = found.groupBy(*group, "component").agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    return found.join(sizes.hint("merge"), [*group, "component"]).select(*names, "component")
