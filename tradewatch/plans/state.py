"""Latest-state jobs: the per-symbol cache, its expiry, the dashboard and lookups.

``as_of`` defaults to the newest trade time on the topic, i.e. the state a
reader would have seen right after the last recorded trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.operators import state as stt
from tradewatch.plans.trades import decoded_topic, newest_trade_time, scored_topic, with_scored
from tradewatch.session import new_run_dir
from tradewatch.sources.tables import read_table


def feed_end(spark: SparkSession, data_dir: str):
    """Newest trade time on the topic (one scalar aggregate)."""
    return decoded_topic(spark, data_dir).agg(F.max("trade_time")).first()[0]


def latest_signal_per_symbol(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Write the latest value per symbol as a small keyed table and return it."""
    out = out_dir or new_run_dir(spark, "latest_state")
    stt.latest_per_symbol(scored_topic(spark, data_dir, cfg)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*stt.LATEST_COLUMNS)


def latest_state_ttl(spark: SparkSession, data_dir: str, as_of=None, ttl_seconds: int | None = None,
                     cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    if ttl_seconds is not None:
        cfg = SurveillanceConfig(**{**cfg.__dict__, "latest_ttl_seconds": ttl_seconds})

    def build(scored: DataFrame) -> DataFrame:
        at = as_of if as_of is not None else newest_trade_time(scored)
        return stt.latest_as_of(scored, at, cfg).select(*stt.LATEST_COLUMNS)
    return with_scored(spark, data_dir, build, cfg)


def active_alert_count(spark: SparkSession, data_dir: str, as_of=None,
                       cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    return stt.active_alert_count(scored_topic(spark, data_dir, cfg), as_of)


def risk_dashboard(spark: SparkSession, data_dir: str, as_of=None,
                   cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    watched = read_table(spark, data_dir, "instruments").filter(F.col("watched"))

    def build(scored: DataFrame) -> DataFrame:
        at = as_of if as_of is not None else newest_trade_time(scored)
        return stt.dashboard(watched, stt.latest_as_of(scored, at, cfg), stt.active_alert_count(scored, at))
    return with_scored(spark, data_dir, build, cfg)


def lookup_symbols(spark: SparkSession, data_dir: str, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Each question's symbol lookup, answered with the value live when asked."""
    questions = read_table(spark, data_dir, "analyst_questions").filter(F.col("symbol").isNotNull())
    probes = questions.select(F.col("question_id").alias("probe_id"),
                              F.upper("symbol").alias("key"), F.col("asked_at").alias("at"))
    values = stt.collapse_per_milli(scored_topic(spark, data_dir, cfg))
    found = stt.lookup_as_of(values, probes, cfg.latest_ttl_seconds * 1000, cfg)
    return found.select(F.col("probe_id").alias("question_id"), F.col("key").alias("symbol"),
                        F.col("v.vwap").alias("vwap"), F.col("v.zscore").alias("zscore"),
                        F.lit("latest_state").alias("source"))
