"""Window statistics and per-trade anomaly scoring.

A scoring population is one symbol in one 30-second event-time window,
optionally further split by extra ``scope`` columns (``batch_id`` reproduces
the live job, which scores each micro-batch alone).  Each trade is compared
with the unweighted mean and sample deviation of its own population, itself
included; VWAP is reported alongside.

Two physical strategies compute the same result:

* ``join`` (whole-window backfills): aggregate with map-side partial
  aggregation, then join the statistics back.  Nothing is written in between,
  so a job that needs few columns reads and shuffles only those, and adaptive
  execution splits the trades of a crowded window over several tasks.
* ``window`` (per-batch scoring): populations are bounded by the batch size,
  so window aggregates over the population avoid a second scan and a join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.functions.columns import (alert_type, is_anomalous, millis_to_ts, safe_ratio,
                                          severity, ts_text, window_end_ms, window_start_ms, zscore)
from tradewatch.operators.joins import number_in_order

STAT_COLUMNS = ["vwap", "price_mean", "price_stddev", "volume_mean", "volume_stddev",
                "total_volume", "trade_count"]

SIGNAL_COLUMNS = ["symbol", "trade_id", "price", "quantity", "notional_value", "vwap",
                  "price_zscore", "volume_zscore", "is_anomalous", "severity", "alert_type",
                  "window_start", "window_end", "trade_time_iso", "computed_at"]


def run_stamp() -> str:
    """The current instant as ISO-8601 text, stamped once per run or batch."""
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def scorable_trades(decoded: DataFrame, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Decoded records that have an event time, tagged with their window start."""
    return (decoded.filter(F.col("trade_time_ms").isNotNull())
            .withColumn("window_start_ms", window_start_ms("trade_time_ms", cfg.window_ms)))


def _stat_exprs() -> list:
    p, q = F.col("price"), F.col("quantity")
    return [
        safe_ratio(F.sum(p * q), F.sum(q)).alias("vwap"),
        F.avg(p).alias("price_mean"),
        F.stddev_samp(p).alias("price_stddev"),
        F.avg(q).alias("volume_mean"),
        F.stddev_samp(q).alias("volume_stddev"),
        F.sum(q).alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def window_statistics(trades: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, symbol, window); a NULL symbol forms its own group."""
    return trades.groupBy(*scope, "symbol", "window_start_ms").agg(*_stat_exprs())


def attach_statistics(trades: DataFrame, scope: Sequence[str] = (), strategy: str = "join") -> DataFrame:
    """Trades with the statistics of their population.

    A trade with a NULL symbol gets NULL statistics (it matches no
    population), as the equi-join in the live job does.
    """
    keys = [*scope, "symbol", "window_start_ms"]
    if strategy == "join":
        return trades.join(window_statistics(trades, scope), keys, "left")
    if strategy != "window":
        raise ValueError(f"unknown strategy {strategy!r}")
    group = Window.partitionBy(*keys)
    p, q = F.col("price"), F.col("quantity")
    known = F.col("symbol").isNotNull()
    exprs = {
        "vwap": safe_ratio(F.sum(p * q).over(group), F.sum(q).over(group)),
        "price_mean": F.avg(p).over(group),
        "price_stddev": F.stddev_samp(p).over(group),
        "volume_mean": F.avg(q).over(group),
        "volume_stddev": F.stddev_samp(q).over(group),
        "total_volume": F.sum(q).over(group),
        "trade_count": F.count(F.lit(1)).over(group),
    }
    return trades.select("*", *[F.when(known, e).alias(n) for n, e in exprs.items()])


def score(trades_with_stats: DataFrame, cfg: SurveillanceConfig = DEFAULT,
          stamp: str | None = None) -> DataFrame:
    """Add z-scores, flag, severity, alert type, window text and ``computed_at``."""
    z = zscore("price", "price_mean", "price_stddev")
    zscores = {"price_zscore": z, "volume_zscore": zscore("quantity", "volume_mean", "volume_stddev")}
    return trades_with_stats.withColumns(zscores).withColumns({
        "is_anomalous": is_anomalous("price_zscore", cfg),
        "severity": severity("price_zscore", cfg),
        "alert_type": alert_type("price_zscore", cfg),
        "window_start": ts_text(millis_to_ts("window_start_ms")),
        "window_end": ts_text(millis_to_ts(window_end_ms("window_start_ms", cfg.window_ms))),
        "computed_at": F.lit(stamp or run_stamp())})


def score_trades(decoded: DataFrame, cfg: SurveillanceConfig = DEFAULT, scope: Sequence[str] = (),
                 strategy: str = "join", stamp: str | None = None) -> DataFrame:
    """Score decoded records: all decoded columns plus statistics and scores."""
    trades = scorable_trades(decoded, cfg)
    return score(attach_statistics(trades, scope, strategy), cfg, stamp)


def assign_batches(topic: DataFrame, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Tag each topic record with the replayed micro-batch that would deliver
    it: batch ``k`` holds records ``k*n .. k*n+n-1`` in offset order."""
    numbered = number_in_order(topic, "msg_offset", "topic_partition", cfg.offset_bucket_size)
    return (numbered.withColumn("batch_id", F.floor(F.col("position") / F.lit(cfg.max_records_per_batch))
                                .cast("long"))
            .drop("position"))
