"""Store-facing jobs: publish signals, store anomalies, derive alerts, archive trades.

Each job writes into a fresh folder under the shared root (or a folder the
caller names) and returns what it stored, read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.functions.columns import millis_to_ts, window_end_ms
from tradewatch.operators import store as st
from tradewatch.operators import trade_analytics as ta
from tradewatch.operators.ranking import top_n
from tradewatch.operators.scoring import SIGNAL_COLUMNS
from tradewatch.plans.trades import decoded_topic, scored_topic
from tradewatch.session import new_run_dir
from tradewatch.sources import sinks
from tradewatch.sources.tables import read_table


RECORD_KEYS = ["topic_partition", "msg_offset"]  # what identifies a topic record


def signal_messages(scored: DataFrame) -> DataFrame:
    """Unkeyed JSON signal messages; NULL fields are left out of the text."""
    return scored.select("msg_offset", "topic_partition", F.to_json(F.struct(*SIGNAL_COLUMNS)).alias("msg_value"))


def publish_signal_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    out = out_dir or new_run_dir(spark, "signal_messages")
    msgs = signal_messages(scored_topic(spark, data_dir, cfg))
    sinks.publish_messages(sinks.unstored(msgs, out, RECORD_KEYS), out, value="msg_value", extra=RECORD_KEYS)
    return spark.read.parquet(out).select("msg_offset", F.col("value").alias("msg_value"))


def store_anomaly_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Append anomalous scored trades to ``risk_signals``; rejects go to quarantine.

    Rows are numbered after the newest stored one.  The store also keeps each
    row's topic partition and offset, by which a rerun knows it.
    """
    out = out_dir or new_run_dir(spark, "risk_signals")
    stored = sinks.read_or_empty(spark, f"{out}/risk_signals", "id bigint")
    next_id = F.lit((stored.agg(F.max("id")).first()[0] or 0) + 1) + F.monotonically_increasing_id()
    anomalies = scored_topic(spark, data_dir, cfg).filter(F.col("is_anomalous"))
    sinks.write_split(st.conform_risk_signals(anomalies, next_id, F.current_timestamp(), cfg),
                      f"{out}/risk_signals", f"{out}/risk_signals_quarantine", RECORD_KEYS)
    return spark.read.parquet(f"{out}/risk_signals").select(*st.RISK_SIGNAL_COLUMNS)


def stored_signals(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT,
                   scored: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The signal store as the reads see it: ids are trade ids and
    ``computed_at`` is the window end, so reads are reproducible.  ``scored``
    reuses an already scored topic, and ``keep`` names columns of it to carry along."""
    scored = scored if scored is not None else scored_topic(spark, data_dir, cfg)
    window_end = millis_to_ts(window_end_ms("window_start_ms", cfg.window_ms))
    anomalies = scored.filter(F.col("is_anomalous"))
    good, _ = st.split_valid(st.conform_risk_signals(anomalies, F.col("trade_id"), window_end, cfg, keep))
    return good


def signal_order() -> list:
    """Newest stored signal first: computed_at, then trade id, then offset."""
    return [F.desc_nulls_last("computed_at"), F.desc_nulls_last("trade_id"),
            F.desc_nulls_last("msg_offset")]


def recent_signals_from(stored: DataFrame, symbol: str | None = None, row_limit: int = 50) -> DataFrame:
    if symbol:
        stored = stored.filter(F.col("symbol") == F.lit(symbol.upper()))
    return top_n(stored, signal_order(), row_limit).select(
        "rank", "msg_offset", "trade_id", "symbol", "window_start", "window_end", "vwap",
        "price_zscore", "volume_zscore", "trade_count", "total_volume", "is_anomalous",
        "computed_at")


def recent_signals(spark: SparkSession, data_dir: str, symbol: str | None = None,
                   row_limit: int = 50, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return recent_signals_from(stored_signals(spark, data_dir, cfg), symbol, row_limit)


def derive_aml_alerts(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                      cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Append one alert per anomalous trade to the alert store and return the store.

    Ids derive from (symbol, trade_id), so a rerun adds no second alert.
    """
    store = store_dir or new_run_dir(spark, "aml_alerts")
    first = st.first_anomaly_per_trade(scored_topic(spark, data_dir, cfg))
    sinks.write_split(st.conform_alerts(first, F.current_timestamp(), cfg), f"{store}/alerts", f"{store}/quarantine",
                      ["alert_id"], st.ALERT_COLUMNS)
    return spark.read.schema(st.ALERT_SCHEMA).parquet(f"{store}/alerts")


def archive_raw_trades(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Merge topic trades into the archive; the result is the whole archive.

    The archive is the given table plus an append-only folder of added rows,
    so the existing rows are never rewritten.
    """
    store = store_dir or new_run_dir(spark, "trade_archive")
    base = read_table(spark, data_dir, "trade_archive")
    added_path = f"{store}/added"
    added = sinks.read_or_empty(spark, added_path, st.ARCHIVE_SCHEMA)
    archive = base.unionByName(added)
    deduped = ta.dedup_trades(decoded_topic(spark, data_dir))
    bounds = archive.agg(F.max("id").alias("m")).first()
    first_id = (bounds["m"] or 0) + 1
    # The smallest offset of the raw topic (one column, no decoding) bounds
    # every candidate's offset from below, so new ids stay above first_id.
    min_offset = read_table(spark, data_dir, "trade_topic").agg(F.min("msg_offset")).first()[0] or 0
    id_col = F.lit(first_id) + F.col("msg_offset") - F.lit(min_offset)
    conformed = st.conform_archive(deduped, id_col, cfg).join(
        archive.select("symbol", "trade_id"), ["symbol", "trade_id"], "left_anti")
    sinks.write_split(conformed, added_path, f"{store}/quarantine", ["symbol", "trade_id"], st.ARCHIVE_COLUMNS)
    return base.unionByName(spark.read.schema(st.ARCHIVE_SCHEMA).parquet(added_path))
