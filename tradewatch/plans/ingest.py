"""Frame ingest jobs: normalize landed frames, quarantine rejects, publish trades."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.operators import ingest as ig
from tradewatch.operators.joins import join_small
from tradewatch.session import new_run_dir
from tradewatch.sources import sinks
from tradewatch.sources.tables import read_table

INGEST_COLUMNS = ["frame_id", *ig.TRADE_COLUMNS]
QUARANTINE_COLUMNS = ["frame_id", "received_at", "payload", "reject_reason"]


def _watched(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments").filter(F.col("watched")).select("symbol")


def ingest_frames(frames: DataFrame, watched: DataFrame, out_dir: str,
                  cfg: SurveillanceConfig = DEFAULT) -> None:
    """One ingest pass: write normalized watched trades, keyed messages and rejects.

    A frame that an earlier pass stored is not stored again, and the messages
    are those of stored trades not yet published: a pass that follows a failed
    one completes what is missing.

    Frames are parsed once: the classified frames are written to the run
    folder partitioned by outcome (rejects keep their payload, accepted
    frames keep only the parsed fields), and both outputs read their own
    partitions back.
    """
    spark = frames.sparkSession
    staged = f"{out_dir}/classified/{uuid.uuid4().hex}"
    classified = ig.classify_frames(frames).filter(F.col("outcome") != "dropped")
    # Accepted trades of unwatched symbols go no further than this.
    keys = watched.select(F.upper("symbol").alias("_w"), F.lit(True).alias("_watched")).distinct()
    classified = join_small(classified.withColumn("_w", F.upper("r.symbol")), keys, "_w", "left",
                            materialize_small=False)
    classified = classified.filter(F.col("_watched") | (F.col("outcome") != "accepted"))
    to_write = classified.select("frame_id", "received_at",
                                 F.when(F.col("outcome") != "accepted", F.col("payload")).alias("payload"),
                                 "r", "outcome")
    to_write.write.mode("errorifexists").partitionBy("outcome").parquet(staged)
    # Read with the written schema: a run with no parsed frames leaves no files.
    parsed = spark.read.schema(to_write.schema).parquet(staged)
    trades = ig.normalize_trades(parsed.filter(F.col("outcome") == "accepted")).select(*INGEST_COLUMNS)
    sinks.append_table(trades, f"{out_dir}/trades", ["frame_id"])
    rejects = parsed.filter(F.col("outcome").isin(*ig.REJECT_REASONS)) \
        .select("frame_id", "received_at", "payload", F.col("outcome").alias("reject_reason"))
    sinks.append_table(rejects, f"{out_dir}/quarantine", ["frame_id"])
    stored = spark.read.schema(trades.schema).parquet(f"{out_dir}/trades")
    unsent = sinks.unstored(stored, f"{out_dir}/messages", ["frame_id"])
    sinks.publish_messages(ig.trade_messages(unsent), f"{out_dir}/messages", value="msg_value",
                           key="msg_key", order=["trade_time_ms", "trade_id"], extra=["frame_id"])


def ingest_exchange_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    out = out_dir or new_run_dir(spark, "frame_ingest")
    ingest_frames(read_table(spark, data_dir, "trade_frames"), _watched(spark, data_dir), out, cfg)
    return spark.read.parquet(f"{out}/trades").select(*INGEST_COLUMNS)


def quarantine_bad_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "frame_quarantine")
    classified = ig.classify_frames(read_table(spark, data_dir, "trade_frames"))
    rejects = classified.filter(F.col("outcome").isin(*ig.REJECT_REASONS)) \
        .select("frame_id", "received_at", "payload", F.col("outcome").alias("reject_reason"))
    sinks.append_table(rejects, f"{out}/quarantine", ["frame_id"])
    return spark.read.parquet(f"{out}/quarantine").select(*QUARANTINE_COLUMNS)


def frame_rejection_summary(spark: SparkSession, data_dir: str,
                            cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Hourly frame outcomes; accepted frames split into watched and unwatched."""
    classified = ig.classify_frames(read_table(spark, data_dir, "trade_frames"))
    symbol = F.upper(F.col("r.symbol"))
    keyed = classified.select("received_at", "outcome",
                              F.when(F.col("outcome") == "accepted", symbol).alias("_w"))
    watched = _watched(spark, data_dir).select(F.upper("symbol").alias("_w"), F.lit(True).alias("_hit")).distinct()
    labelled = join_small(keyed, watched, "_w", "left", materialize_small=False).select(
        "received_at",
        F.when(F.col("outcome") != "accepted", F.col("outcome"))
        .when(F.col("_hit"), F.lit("accepted")).otherwise(F.lit("unwatched")).alias("outcome"))
    return (labelled.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"), "outcome")
            .agg(F.count(F.lit(1)).alias("frames")))


def publish_trade_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Publish watched trades keyed by symbol, in (trade time, trade id) order per key."""
    out = out_dir or new_run_dir(spark, "trade_messages")
    ingest_frames(read_table(spark, data_dir, "trade_frames"), _watched(spark, data_dir), out, cfg)
    return spark.read.parquet(f"{out}/messages").select(
        "frame_id", F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
