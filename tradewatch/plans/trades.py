"""Trade-topic jobs: decoding, scoring, window statistics and trade analytics.

Each job takes a session and the folder holding the tables and returns a
DataFrame; parameters have the live job's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.functions.columns import millis_to_ts, window_end_ms
from tradewatch.operators import decode as dec
from tradewatch.operators import scoring as sc
from tradewatch.operators import trade_analytics as ta
from tradewatch.operators.joins import materialize
from tradewatch.sources.tables import read_table

SCORED_COLUMNS = ["msg_offset", *sc.SIGNAL_COLUMNS]


def decoded_topic(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return dec.decode_trade_messages(read_table(spark, data_dir, "trade_topic"), keep)


def scored_topic(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT,
                 stamp: str | None = None) -> DataFrame:
    """Every topic trade scored against its whole window (all internal columns)."""
    return sc.score_trades(decoded_topic(spark, data_dir, keep=("topic_partition",)), cfg, stamp=stamp)


SCORED_FOR_STATE = ["symbol", "trade_id", "msg_offset", "trade_time_ms", "window_start_ms", "vwap",
                    "price_zscore", "volume_zscore", "is_anomalous", "trade_count", "total_volume"]


def with_scored(spark: SparkSession, data_dir: str, build, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Run ``build(scored)`` over a narrow, persisted projection of the scored
    topic and return its result written to the checkpoint folder.

    For jobs with small results that read the scored trades several times
    (latest values, anomaly counts, stored signals, the default moment): the
    topic's JSON is decoded once, and the persisted trades are released
    before returning.
    """
    scored = scored_topic(spark, data_dir, cfg).select(*SCORED_FOR_STATE).persist()
    try:
        return materialize(build(scored))
    finally:
        scored.unpersist()


def newest_trade_time(scored: DataFrame):
    """Newest trade time among scored trades (one scalar aggregate)."""
    return scored.agg(F.max(millis_to_ts("trade_time_ms"))).first()[0]


def scored_per_batch(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT,
                     stamp: str | None = None) -> DataFrame:
    """Every topic trade scored within its replayed micro-batch."""
    topic = sc.assign_batches(read_table(spark, data_dir, "trade_topic"), cfg)
    decoded = dec.decode_trade_messages(topic, keep=("batch_id",))
    return sc.score_trades(decoded, cfg, scope=("batch_id",), strategy="window", stamp=stamp)


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_topic(spark, data_dir)


def window_statistics(spark: SparkSession, data_dir: str,
                      cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    trades = sc.scorable_trades(decoded_topic(spark, data_dir), cfg)
    return sc.window_statistics(trades).select(
        "symbol", millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts(window_end_ms("window_start_ms", cfg.window_ms)).alias("window_end"),
        *sc.STAT_COLUMNS)


def score_trades_backfill(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT,
                          stamp: str | None = None) -> DataFrame:
    return scored_topic(spark, data_dir, cfg, stamp).select(*SCORED_COLUMNS)


def score_trades_per_batch(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT,
                           stamp: str | None = None) -> DataFrame:
    return scored_per_batch(spark, data_dir, cfg, stamp).select(*SCORED_COLUMNS, "batch_id")


def batch_counts(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return (scored_per_batch(spark, data_dir, cfg).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("trades"), F.count(F.lit(1)).alias("signals"),
                 F.count_if(F.col("is_anomalous")).alias("anomalies")))


def volume_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0,
                     cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    z = F.col("volume_zscore")
    return (scored_topic(spark, data_dir, cfg)
            .filter(F.isnan(z) | (F.abs(z) > F.lit(threshold)))
            .select("msg_offset", "symbol", "trade_id", "quantity", "volume_zscore", "window_start"))


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.dedup_trades(decoded_topic(spark, data_dir))


def duplicate_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.duplicate_trade_messages(decoded_topic(spark, data_dir, keep=("msg_value",)))


def late_trade_report(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return ta.late_trade_report(decoded_topic(spark, data_dir), cfg)


def check_notional_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.check_notional_values(decoded_topic(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.daily_vwap(ta.dedup_trades(decoded_topic(spark, data_dir)))


def rolling_vwap(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return ta.rolling_vwap(decoded_topic(spark, data_dir), cfg)


def busiest_windows(spark: SparkSession, data_dir: str, k: int = 10,
                    cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    trades = sc.scorable_trades(decoded_topic(spark, data_dir), cfg)
    return ta.busiest_windows(sc.window_statistics(trades), k)


def anomaly_rate_by_symbol_hour(spark: SparkSession, data_dir: str,
                                cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return ta.anomaly_rate_by_symbol_hour(scored_topic(spark, data_dir, cfg))


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.ingest_latency_percentiles(decoded_topic(spark, data_dir))
