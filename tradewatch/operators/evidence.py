"""Evidence around alerts, and alert thresholds judged by reviewers' verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.functions.columns import is_finite, safe_ratio, usable_ms
from tradewatch.operators.sliding import floor_divide

ALERT_KEY = ["id", "alert_id", "symbol", "created_at"]


def alert_evidence(alerts: DataFrame, trades: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Every trade of an alert's symbol in ``(created_at - lookback, created_at]``, once per alert.

    Time is cut into buckets as long as the lookback, so a moment's evidence
    lies in its own bucket and the one before.  Alerts go to both, each trade
    to one, and they meet by symbol and bucket: at most half of what meets is
    no evidence, and crowded buckets are split by Spark.
    """
    width = lookback_seconds * 1000
    until, after = F.unix_millis("created_at"), F.floor((F.unix_micros("created_at") - width * 1000) / 1000)
    asked = alerts.select(*ALERT_KEY).distinct().select(
        F.struct(*ALERT_KEY).alias("_alert"), F.upper("symbol").alias("_symbol"), until.alias("_until"), after.alias("_after"))
    last = floor_divide("_until", width)
    asked = asked.withColumn("_bucket", F.explode(F.array(last, last - 1)))
    timed = (trades.filter(is_finite("price") & is_finite("quantity") & usable_ms("trade_time_ms").isNotNull())
             .withColumnRenamed("symbol", "trade_symbol")
             .withColumns({"_symbol": F.upper("trade_symbol"), "_bucket": floor_divide("trade_time_ms", width)}))
    in_time = (F.col("trade_time_ms") > F.col("_after")) & (F.col("trade_time_ms") <= F.col("_until"))
    return timed.join(asked, ["_symbol", "_bucket"]).filter(in_time).select(
        "_alert.*", "trade_symbol", "trade_id", "price", "quantity", "trade_time_ms", "is_anomalous")


def summarize_evidence(alerts: DataFrame, evidence: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per alert: its evidence trades in figures, and how often the audit trail names it."""
    facts = evidence.groupBy(*ALERT_KEY).agg(
        F.count(F.lit(1)).alias("trades"), F.min("price").alias("low_price"), F.max("price").alias("high_price"),
        safe_ratio(F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")).alias("vwap"),
        F.count_if("is_anomalous").alias("anomalous_trades"))
    named = (audit.filter(F.col("alert_id").isNotNull()).groupBy(F.lower("alert_id").alias("_named"))
             .agg(F.count(F.lit(1)).alias("audit_events")))
    return (alerts.join(facts, ALERT_KEY, "left").join(named, F.lower(alerts["alert_id"]) == F.col("_named"), "left")
            .select("id", "alert_id", "symbol", "status", "report_reference_id", F.coalesce("trades", F.lit(0)).alias("trades"),
                    "low_price", "high_price", "vwap", F.coalesce("anomalous_trades", F.lit(0)).alias("anomalous_trades"),
                    F.coalesce("audit_events", F.lit(0)).alias("audit_events")))


def judge_thresholds(scored: DataFrame, reviews: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """What each alert threshold on |price z-score| would flag, and how often rightly.

    Scores and verdicts are brought together per trade once.  A trade's level
    is the number of thresholds it exceeds; each threshold's figures are then
    sums over a handful of levels, however many thresholds are compared.
    """
    limits = sorted({float(t) for t in thresholds})
    key = ["symbol", "trade_id"]
    no_score, none = F.lit(None).cast("double").alias("z"), F.lit(0)
    trades = (scored.filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
              .select(*key, F.abs("price_zscore").alias("z"), none.alias("manipulated"), none.alias("normal")))
    verdicts = reviews.select(*key, no_score, (F.col("verdict") == "manipulated").cast("int").alias("manipulated"),
                              (F.col("verdict") == "normal").cast("int").alias("normal"))
    judged = trades.unionByName(verdicts).groupBy(*key).agg(
        F.max("z").alias("z"), F.sum("manipulated").alias("manipulated"), F.sum("normal").alias("normal"))
    level = F.size(F.filter(F.array(*[F.lit(t) for t in limits]), lambda t: F.col("z") > t))
    levels = judged.groupBy(F.when(F.col("z").isNull(), 0).otherwise(level).alias("level")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("manipulated").alias("manipulated"), F.sum("normal").alias("normal"))
    spark = scored.sparkSession
    steps = spark.createDataFrame(list(enumerate([None, *limits])), "level int, threshold double")
    above = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(name: str, window=above):
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    hit, wrong = F.col("manipulated_flagged"), F.col("normal_flagged")
    return (steps.join(levels, "level", "left")
            .select("threshold", total("trades").alias("flagged_trades"), total("manipulated").alias("manipulated_flagged"),
                    total("normal").alias("normal_flagged"),
                    (total("manipulated", everywhere) - total("manipulated")).alias("manipulated_missed"))
            .filter(F.col("threshold").isNotNull())
            .withColumn("precision", safe_ratio(hit, hit + wrong))
            .withColumn("recall", safe_ratio(hit, hit + F.col("manipulated_missed"))))
