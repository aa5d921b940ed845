"""Trades that look like wash trades by their shape.

Wash trading puts the same party on both sides of a trade.  Where the accounts
behind orders are unknown, three signatures can still be observed:

* ``self_match``: the buyer and seller order of a trade are the same order;
* ``order_on_both_sides``: an order id that buys in one trade sells in
  another trade of the same symbol (a semi-join, so one busy order never
  produces pairs of trades);
* ``round_trip``: a trade followed within ``max_gap_ms`` by a trade of the
  same symbol, price and quantity with the opposite aggressor side.  Each
  trade is paired only with its nearest predecessor of the same shape, found
  with ``lag`` inside fixed time slices, so no group is expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.operators.sliding import floor_divide

WASH_COLUMNS = ["symbol", "trade_id", "msg_offset", "trade_time_ms", "price", "quantity",
                "is_buyer_maker", "reason", "related_trade_id", "gap_ms"]


def _flag(df: DataFrame, reason: str) -> DataFrame:
    return df.select("symbol", "trade_id", "msg_offset", "trade_time_ms", "price", "quantity",
                     "is_buyer_maker", F.lit(reason).alias("reason"),
                     F.lit(None).cast("long").alias("related_trade_id"),
                     F.lit(None).cast("long").alias("gap_ms"))


def wash_trade_patterns(trades: DataFrame, max_gap_ms: int = 5_000,
                          cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Flag trades (one row per trade and reason) that look like wash trades.

    ``trades`` holds one row per trade (deduplicated) with the order ids.
    """
    base = trades.filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    self_match = _flag(base.filter(F.col("buyer_order_id") == F.col("seller_order_id")), "self_match")

    # There are as many orders as trades.  Spark would take them for small, by the size of compressed
    # files, and broadcast them: these are merge joins.
    sellers = base.select("symbol", F.col("seller_order_id").alias("order_id")).filter(
        F.col("order_id").isNotNull()).distinct()
    buyers = base.select("symbol", F.col("buyer_order_id").alias("order_id")).filter(
        F.col("order_id").isNotNull()).distinct()
    buys_also_sold = base.join(sellers.withColumnRenamed("order_id", "buyer_order_id").hint("merge"),
                               ["symbol", "buyer_order_id"], "left_semi")
    sells_also_bought = base.join(buyers.withColumnRenamed("order_id", "seller_order_id").hint("merge"),
                                  ["symbol", "seller_order_id"], "left_semi")
    both_sides = _flag(buys_also_sold.unionByName(sells_also_bought).dropDuplicates(["symbol", "trade_id"]),
                       "order_on_both_sides")

    shaped = base.filter(F.col("trade_time_ms").isNotNull() & F.col("price").isNotNull()
                         & F.col("quantity").isNotNull() & ~F.isnan("price") & ~F.isnan("quantity")
                         & F.col("is_buyer_maker").isNotNull())
    width = max(cfg.time_slice_ms, max_gap_ms)
    own = floor_divide("trade_time_ms", width)
    near_end = F.pmod("trade_time_ms", F.lit(width)) >= F.lit(width - max_gap_ms)
    sliced = shaped.select("*", own.alias("_own"),
                           F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own)))
                           .alias("_slice"))
    w = Window.partitionBy("symbol", "price", "quantity", "_slice").orderBy("trade_time_ms", "trade_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    trade, maker_buys = F.struct("trade_id", "trade_time_ms", "is_buyer_maker"), F.col("is_buyer_maker")
    prev = F.when(maker_buys, F.last(F.when(~maker_buys, trade), ignorenulls=True).over(before)).otherwise(
        F.last(F.when(maker_buys, trade), ignorenulls=True).over(before))
    paired = (sliced.withColumn("_prev", prev)
              .filter((F.col("_slice") == F.col("_own")) & F.col("_prev").isNotNull()
                      & (F.col("_prev.is_buyer_maker") != F.col("is_buyer_maker"))
                      & (F.col("trade_time_ms") - F.col("_prev.trade_time_ms") <= max_gap_ms)))
    round_trip = paired.select(
        "symbol", "trade_id", "msg_offset", "trade_time_ms", "price", "quantity", "is_buyer_maker",
        F.lit("round_trip").alias("reason"), F.col("_prev.trade_id").alias("related_trade_id"),
        (F.col("trade_time_ms") - F.col("_prev.trade_time_ms")).alias("gap_ms"))
    return self_match.unionByName(both_sides).unionByName(round_trip).select(*WASH_COLUMNS)
