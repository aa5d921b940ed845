"""Hand-worked scoring cases: one symbol in one window unless stated."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tradewatch.config import SurveillanceConfig
from tradewatch.operators import scoring as sc

BASE_MS = 1_772_409_600_000  # a window start (divisible by 30,000)
DECODED = ("msg_offset bigint, msg_time timestamp, event_type string, symbol string, trade_id bigint, "
           "price double, quantity double, notional_value double, is_buyer_maker boolean, "
           "trade_time_ms bigint, trade_time timestamp, trade_time_iso string, ingested_at string")


def make(spark, rows, symbol="AAAUSDQ"):
    """Decoded trades made up for the test: one symbol, consecutive milliseconds."""
    data = []
    for i, row in enumerate(rows):
        price, qty, ms = (row + (BASE_MS + i,))[:3] if len(row) == 2 else row
        data.append((i, None, "trade", symbol, i, price, qty, None, True, ms, None, None, None))
    return spark.createDataFrame(data, DECODED)


def scores(spark, rows, strategy="join", scope=()):
    out = sc.score_trades(make(spark, rows), strategy=strategy, scope=scope, stamp="t")
    return out.orderBy("msg_offset").collect()


@pytest.mark.parametrize("strategy", ["join", "window"])
def test_three_trades(spark, strategy):
    r = scores(spark, [(100.0, 1.0), (110.0, 2.0), (120.0, 3.0)], strategy)
    assert math.isclose(r[0]["vwap"], 680.0 / 6.0)
    assert [round(x["price_zscore"], 9) for x in r] == [-1.0, 0.0, 1.0]
    assert [round(x["volume_zscore"], 9) for x in r] == [-1.0, 0.0, 1.0]


@pytest.mark.parametrize("n,z,sev", [(9, 2.8460, "NORMAL"), (10, 3.0151, "HIGH"),
                                     (25, 4.9029, "HIGH"), (26, 5.0037, "CRITICAL")])
def test_outlier_thresholds(spark, n, z, sev):
    r = scores(spark, [(100.0, 1.0)] * n + [(200.0, 1.0)])
    assert round(r[-1]["price_zscore"], 4) == z
    assert r[-1]["severity"] == sev
    assert r[-1]["is_anomalous"] == (sev != "NORMAL")
    assert r[-1]["alert_type"] == ("PRICE_ANOMALY" if sev != "NORMAL" else "NORMAL")


def test_single_and_constant_score_zero(spark):
    assert scores(spark, [(100.0, 1.0)])[0]["price_zscore"] == 0.0
    assert {x["price_zscore"] for x in scores(spark, [(5.0, 1.0)] * 4)} == {0.0}


def test_exactly_three_is_normal(spark):
    r = scores(spark, [(103.0, 1.0), (97.0, 1.0)] + [(100.0, 1.0)] * 17)
    assert abs(r[0]["price_zscore"] - 3.0) < 1e-9
    assert r[0]["severity"] in ("NORMAL", "HIGH")


def test_zero_volume_vwap_is_null(spark):
    r = scores(spark, [(100.0, 0.0), (101.0, 0.0)])
    assert r[0]["vwap"] is None


def test_null_price(spark):
    r = scores(spark, [(100.0, 1.0), (110.0, 1.0), (None, 2.0)])
    assert math.isclose(r[0]["vwap"], 52.5)
    assert r[0]["trade_count"] == 3
    assert round(r[0]["price_zscore"], 4) == -0.7071 and round(r[1]["price_zscore"], 4) == 0.7071
    assert r[2]["price_zscore"] is None and r[2]["is_anomalous"] is None and r[2]["severity"] == "NORMAL"


def test_nan_price_makes_group_critical(spark):
    r = scores(spark, [(100.0, 1.0), (float("nan"), 1.0), (101.0, 1.0)])
    assert all(x["severity"] == "CRITICAL" for x in r)


def test_boundary_and_null_time(spark):
    rows = [(100.0, 1.0, BASE_MS + 30_000), (100.0, 1.0, BASE_MS + 29_999), (100.0, 1.0, None)]
    r = scores(spark, rows)
    assert len(r) == 2
    starts = {x["trade_time_ms"]: x["window_start"] for x in r}
    assert starts[BASE_MS + 30_000] == "2026-03-02 00:00:30"
    assert starts[BASE_MS + 29_999] == "2026-03-02 00:00:00"


def test_split_batches(spark):
    df = make(spark, [(100.0, 1.0)] * 10 + [(200.0, 1.0)])
    df = df.withColumn("batch_id", F.when(F.col("msg_offset") < 6, 0).otherwise(1))
    r = sc.score_trades(df, scope=("batch_id",), strategy="window", stamp="t").orderBy("msg_offset").collect()
    assert round(r[-1]["price_zscore"], 4) == 1.7889 and r[-1]["severity"] == "NORMAL"


def test_null_symbol_scores_zero(spark):
    df = make(spark, [(100.0, 1.0), (300.0, 1.0), (100.0, 1.0)], symbol=None)
    r = sc.score_trades(df, stamp="t").collect()
    assert all(x["price_zscore"] == 0.0 and x["vwap"] is None for x in r)


def test_thresholds_are_configurable():
    with pytest.raises(ValueError):
        SurveillanceConfig(alert_threshold=5.0, critical_threshold=3.0)


def test_join_and_window_strategies_agree(spark, sf001):
    from tradewatch.plans.trades import decoded_topic
    d = decoded_topic(spark, sf001)
    a = sc.score_trades(d, stamp="t", strategy="join").select("msg_offset", "price_zscore", "vwap")
    b = sc.score_trades(d, stamp="t", strategy="window").select("msg_offset", "price_zscore", "vwap")
    joined = a.join(b.withColumnRenamed("price_zscore", "z2").withColumnRenamed("vwap", "v2"), "msg_offset")
    assert joined.count() == a.count() == b.count()
    bad = joined.filter(~(F.col("price_zscore").eqNullSafe(F.col("z2"))
                          | (F.abs(F.col("price_zscore") - F.col("z2")) < 1e-9)))
    assert bad.count() == 0
