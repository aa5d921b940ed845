"""Frame ingest: normalized fields, drop/reject/accept rules, and the exactly-once law."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tradewatch.operators import ingest as ig
from tradewatch.plans import ingest as ip
from tradewatch.sources.tables import read_table

FRAMES = "frame_id bigint, received_at timestamp, frame_kind string, payload string"

# Made up for these tests: a wrapped frame of an invented symbol.
TRADE = {"e": "trade", "s": "QUILLUSDQ", "t": 907, "p": "12.5", "q": "8.04", "T": 1_772_500_000_250, "m": False,
         "a": 31, "b": 30}
WRAPPED = json.dumps({"stream": "quillusdq@trade", "data": TRADE})


def run(spark, payloads, kind="text"):
    rows = [(i, None, kind, p) for i, p in enumerate(payloads)]
    classified = ig.classify_frames(spark.createDataFrame(rows, FRAMES))
    return classified


def test_wrapped_frame_becomes_a_trade(spark):
    trade = ig.normalize_trades(run(spark, [WRAPPED])).first()
    moment = datetime.fromtimestamp(TRADE["T"] / 1000, UTC)
    assert {k: trade[k] for k in ("symbol", "trade_id", "buyer_order_id", "seller_order_id", "is_buyer_maker")} == {
        "symbol": TRADE["s"], "trade_id": TRADE["t"], "buyer_order_id": TRADE["b"], "seller_order_id": TRADE["a"],
        "is_buyer_maker": TRADE["m"]}
    assert trade.notional_value == pytest.approx(float(TRADE["p"]) * float(TRADE["q"]))
    assert datetime.fromisoformat(trade.trade_time_iso) == moment and trade.trade_time_iso.endswith(".250000+00:00")


def test_only_whole_json_and_sane_times(spark):
    good = '{"s": "x", "t": 1, "p": "1.5", "q": "2", "T": 5, "m": true}'
    payloads = {good + " xyz": "invalid_json", good + "}": "invalid_json", good + "] x": "invalid_json",
                good + "," + good: "invalid_json", good.replace('"', "'"): "invalid_json",
                good[:-1] + ', "s": "y"}': "accepted", good.replace("5,", "9223372036854775807,"): "accepted"}
    rows = run(spark, list(payloads)).collect()
    assert {r.payload: r.outcome for r in rows} == payloads


def test_whole_second_has_no_fraction(spark):
    frame = '{"s": "X", "t": 1, "p": "1", "q": "2", "T": 1710000000000, "m": false}'
    t = ig.normalize_trades(run(spark, [frame]).filter("outcome = 'accepted'")).collect()[0]
    assert t.trade_time_iso == "2024-03-09T16:00:00+00:00"
    assert t.buyer_order_id is None and t.seller_order_id is None


def test_outcomes(spark):
    payloads = {
        "": "dropped", "  \n\t ": "dropped", "{": "dropped", None: "dropped",
        '{"s": "X", "t": 1, "p": "1", "q": "2", "T": 5': "invalid_json",
        "[1]": "not_object", '{"data": [1]}': "not_object", '{"data": null}': "not_object",
        '{"result": null, "id": 7}': "missing_key",
        '{"s": "X", "t": 1, "p": "1", "q": "2", "T": 5, "m": null}': "missing_key",
        '{"s": "X", "T": 1, "p": "1", "q": "2", "E": 5, "m": true}': "missing_key",
        '{"s": "X", "t": 1, "p": "abc", "q": "2", "T": 5, "m": true}': "bad_number",
        '{"s": "X", "t": 1, "p": "NaN", "q": "2", "T": 5, "m": true}': "bad_number",
        '{"s": "x", "t": 1, "p": "1.5", "q": "2", "T": 5, "m": true}': "accepted",
    }
    keys = list(payloads)
    got = {r.frame_id: r.outcome for r in run(spark, keys).collect()}
    assert [got[i] for i in range(len(keys))] == [payloads[k] for k in keys]
    assert run(spark, [WRAPPED], kind="binary").first().outcome == "dropped"


def test_every_frame_once(spark, sf001):
    frames = read_table(spark, sf001, "trade_frames")
    c = ig.classify_frames(frames)
    assert c.count() == frames.count()
    assert c.filter(F.col("outcome").isNull()).count() == 0
    summary = ip.frame_rejection_summary(spark, sf001).agg(F.sum("frames")).first()[0]
    assert summary == frames.count()


def test_published_order_per_key(spark, sf001, tmp_path):
    ip.publish_trade_messages(spark, sf001, out_dir=str(tmp_path))
    msgs = spark.read.parquet(str(tmp_path / "messages")).withColumn("file", F.input_file_name())
    placed = msgs.withColumn("at", F.monotonically_increasing_id()).collect()
    by_key = {}
    for r in sorted(placed, key=lambda r: (r["file"], r["at"])):
        by_key.setdefault(r["key"], []).append((r["trade_time_ms"], r["trade_id"]))
    assert len(by_key) > 1 and all(v == sorted(v) for v in by_key.values())
    assert all(set(json.loads(r["value"])) == set(ig.TRADE_COLUMNS) for r in placed)


def test_ingest_with_only_dropped_frames(spark, sf0001, tmp_path):
    frames = read_table(spark, sf0001, "trade_frames").filter("frame_kind = 'binary' OR payload IS NULL")
    watched = read_table(spark, sf0001, "instruments").filter("watched").select("symbol")
    ip.ingest_frames(frames, watched, str(tmp_path / "x"))
    assert spark.read.parquet(str(tmp_path / "x" / "trades")).count() == 0
    assert spark.read.parquet(str(tmp_path / "x" / "quarantine")).count() == 0
