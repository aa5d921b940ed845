"""Streams equal their batch replays; stores are append-only and reruns add nothing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from tradewatch.plans import compliance, ingest, signals, state
from tradewatch.sources import sinks

COLS = ["msg_offset", "symbol", "trade_id", "price", "quantity", "vwap", "price_zscore",
        "volume_zscore", "is_anomalous", "severity", "alert_type", "window_start", "batch_id"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 9)
    return v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*COLS).collect()), key=repr)


def test_archive_rerun_adds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "arch")
    first = signals.archive_raw_trades(spark, sf001, store_dir=out).count()
    second = signals.archive_raw_trades(spark, sf001, store_dir=out).count()
    assert first == second
    whole = signals.archive_raw_trades(spark, sf001, store_dir=out)
    assert whole.select("id").distinct().count() == first
    assert whole.select("symbol", "trade_id").distinct().count() == first


RERUN_JOBS = [
    (signals.publish_signal_messages, "out_dir"), (signals.store_anomaly_signals, "out_dir"),
    (signals.derive_aml_alerts, "store_dir"), (signals.archive_raw_trades, "store_dir"),
    (compliance.append_audit_events, "out_dir"), (compliance.validate_aml_alerts, "out_dir"),
    (compliance.audit_alert_queries, "out_dir"), (compliance.audit_analyst_queries, "out_dir"),
    (ingest.ingest_exchange_frames, "out_dir"), (ingest.quarantine_bad_frames, "out_dir"),
    (ingest.publish_trade_messages, "out_dir")]


@pytest.mark.parametrize("job,folder", RERUN_JOBS, ids=lambda j: getattr(j, "__name__", ""))
def test_second_run_adds_nothing(spark, sf0001, sf001, tmp_path, job, folder):
    data_dir = sf001 if job in (signals.store_anomaly_signals, signals.derive_aml_alerts) else sf0001  # the smaller has no anomaly

    def stored():
        tables = {p.parent for p in tmp_path.rglob("*.parquet") if "classified" not in str(p)}
        return {str(t): spark.read.parquet(str(t)).count() for t in tables}

    first = sorted(map(repr, job(spark, data_dir, **{folder: str(tmp_path / "s")}).collect()))
    held = stored()
    again = job(spark, data_dir, **{folder: str(tmp_path / "s")})
    assert first and sorted(map(repr, again.collect())) == first
    assert stored() == held
    for key in {"id", "alert_id"} & set(again.columns):
        ids = again.filter(F.col(key).isNotNull()).select(key)
        assert ids.distinct().count() == ids.count()


def _trade(trade_id: int, price: float, ingested: str) -> str:
    return json.dumps({"event_type": "trade", "symbol": "MADEUP", "trade_id": trade_id, "price": price, "quantity": 1.0,
                       "notional_value": price, "is_buyer_maker": True, "trade_time_ms": 1_772_409_600_000,
                       "trade_time_iso": "2026-03-02T00:00:00+00:00", "ingested_at": ingested})


def test_one_task_sends_all_messages_of_a_key(spark):
    rows = [(k, "", i) for i in range(200) for k in "abc"]
    dealt = sinks.in_key_order(spark.createDataFrame(rows, "key string, value string, at int"), ["at"], one_task_per_key=True)
    placed = dealt.withColumn("task", F.spark_partition_id()).collect()
    assert len({(r.key, r.task) for r in placed}) == 3
    assert all([r["at"] for r in placed if r.key == k] == list(range(200)) for k in "abc")


def test_latest_state_ttl_expires(spark, sf001):
    end = state.feed_end(spark, sf001)
    import datetime as dt
    later = end + dt.timedelta(seconds=301)
    assert state.latest_state_ttl(spark, sf001, as_of=later).count() == 0
    board = state.risk_dashboard(spark, sf001, as_of=later).collect()
    assert all(r.vwap is None and r.zscore is None for r in board) and len(board) == 4
