"""The anomaly score learned from verdicts: better than the z-score on trades it has not seen, and defined on odd rows."""

from __future__ import annotations

from statistics import median_low

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tradewatch.operators import anomaly_model as am
from tradewatch.operators.joins import materialize
from tradewatch.plans.trades import scored_topic
from tradewatch.sources.tables import read_table

TRADES = "symbol string, trade_id bigint, trade_time_ms bigint, price double, quantity double, zscore double"


def test_levels_are_medians_of_three_periods(spark):
    rows = [("Ab" if i % 2 else "AB", i, 700 * i - 5_000, 10.0 + i % 7, 1.0 + i % 5, 0.0) for i in range(40)]
    odd = [("AB", 90, None, 1.0, 1.0, 0.0), (None, 91, 0, 1.0, 1.0, 0.0), ("AB", 92, 0, float("nan"), 1.0, 0.0),
           ("AB", 93, 0, 5.0, 0.0, 0.0), ("AB", 94, 2**63 - 1, 5.0, 1.0, 0.0)]
    found = {r["_period"]: (r["price_level"], r["size_level"])
             for r in am.market_levels(spark.createDataFrame(rows + odd, TRADES), 10_000).collect()}
    for period in found:
        near = [r for r in rows if abs(r[2] // 10_000 - period) <= 1]
        assert found[period] == (median_low(r[3] for r in near), median_low(r[4] for r in near))
    assert set(found) == {p + d for p in {r[2] // 10_000 for r in rows} for d in (-1, 0, 1)}


def test_held_out_verdicts_are_ranked_better_than_by_zscore(spark, sf001):
    scored = materialize(scored_topic(spark, sf001).select(
        "symbol", "trade_id", "trade_time_ms", "price", "quantity", F.col("price_zscore").alias("zscore")))
    judged = materialize(am.add_features(am.reviewed_trades(scored, read_table(spark, sf001, "trade_reviews")),
                                         am.market_levels(scored)))
    held_out = F.pmod(F.xxhash64("symbol", "trade_id"), F.lit(3)) == 0
    ranked = am.anomaly_scores(judged.filter(held_out), am.fit_anomaly_model(judged.filter(~held_out))).select(
        "manipulated", F.col("anomaly_score").cast("double").alias("learned"), F.abs("zscore").alias("plain")).fillna(0.0)

    def area(column: str) -> float:
        return BinaryClassificationEvaluator(labelCol="manipulated", rawPredictionCol=column).evaluate(ranked)

    assert area("learned") > 0.95 > area("plain") + 0.2


def test_odd_rows_and_missing_verdicts(spark):
    nan = float("nan")
    rows = [("AB", i, 1000 * i, 10.0 + i % 3 / 100 + 2 * (i % 10 == 0), 1.0, 0.5) for i in range(60)]
    trades = spark.createDataFrame([*rows, rows[0]], TRADES)
    verdicts = [(s, i, "manipulated" if i % 10 == 0 else "normal") for s, i, *_ in rows] + [("AB", 3, None), ("ZZ", 1, "normal")]
    reviews = spark.createDataFrame(verdicts, "symbol string, trade_id bigint, verdict string")
    levels, judged = am.market_levels(trades), am.reviewed_trades(trades, reviews)
    assert judged.count() == 60
    model = am.fit_anomaly_model(am.add_features(judged, levels))
    odd = spark.createDataFrame([("ab", 1, 0, 12.0, 1.0, 0.5), ("AB", 2, 0, 10.0, 1.0, 0.5), (None, 3, None, None, None, None),
                                 ("AB", 4, 2**63 - 1, nan, -1.0, nan), ("new", 5, 0, 12.0, 1.0, float("inf"))], TRADES)
    score = {r["trade_id"]: r["anomaly_score"] for r in am.anomaly_scores(am.add_features(odd, levels), model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] is None and score[4] is None and 0 <= score[5] <= 1
    assert am.fit_anomaly_model(am.add_features(judged.filter("manipulated = 0"), levels)) is None
    assert am.fit_anomaly_model(am.add_features(judged.limit(0), levels)) is None
    assert {r["anomaly_score"] for r in am.anomaly_scores(am.add_features(odd, levels), None).collect()} == {None}
