from tradewatch.operators.trade_analytics import missing_ranges


def test_missing_ranges_across_slices(spark):
    ids = [("A", i) for i in (1, 2, 5, 9, 10, 11, 47, 48)] + [("a", 6), ("A", 5), ("B", 3), (None, 4), ("B", None)]
    known = spark.createDataFrame(ids, "symbol string, trade_id bigint")
    got = sorted(tuple(r) for r in missing_ranges(known, ids_per_slice=10).collect())
    assert got == [("A", 3, 4, 2), ("A", 7, 8, 2), ("A", 12, 46, 35)]
