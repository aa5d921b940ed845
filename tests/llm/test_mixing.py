import pytest
from pyspark.sql import functions as F

from tradewatch.llm.mixing import mix_documents, mix_sources, source_targets


def _shares(sizes, weights, most):
    """Share, cap, share the excess again, until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 2000, "é": 5, None: 70, "B": 900, "": 1}, {"x": 10}, {"x": 0, "y": 0}, {"a": 1, "b": 1, "c": 10**9}])
def test_targets_share_the_total(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in source_targets(df, (5, 2, 1)).collect()}
    assert got == pytest.approx(_shares(sizes, (5, 2, 1), 3) if sum(sizes.values()) else dict.fromkeys(sizes, 0))


def test_taken_words_come_near_their_targets_and_agree_on_reruns(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, 50 + i % 7) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mix_sources(df, (5, 2, 1)).collect()
    assert sorted(mixed) == sorted(mix_sources(df.repartition(5), (5, 2, 1)).collect())
    taken, target = {}, {}
    for r in mixed:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    assert taken == pytest.approx(target, rel=0.1)
    assert all(0 <= r["repeats"] <= 3 for r in mixed)


def test_copies_and_odd_rows(spark):
    df = spark.createDataFrame([(None, None, 0), (1, "a", 5), (1, "a", 5)], "doc_id bigint, source string, size bigint")
    assert mix_sources(df, (1,)).count() == 3
    assert mix_sources(df.limit(0), (1,)).count() == 0
    docs = spark.createDataFrame([(i, "b" if i % 3 else "a", "w " * (i % 5), i) for i in range(300)],
                                 "doc_id bigint, source string, text string, repeats bigint")
    mixed = mix_documents(docs, (3, 1))
    assert mixed.columns == docs.columns
    taken = {r["doc_id"]: r["n"] for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    want = mix_sources(docs.drop("repeats").selectExpr("doc_id", "source", "doc_id % 5 AS size"), (3, 1)).collect()
    assert taken == {r["doc_id"]: r["repeats"] for r in want if r["repeats"]}
