"""Topic messages that cannot be read: which trade each was, and how to get it back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.columns import iso_from_millis, iso_now_text
from tradewatch.operators.decode import decode_trade_messages, is_readable
from tradewatch.operators.ingest import TRADE_COLUMNS
from tradewatch.operators.joins import materialize

FAILED_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "msg_value", "msg_time", "symbol", "trade_id"]
TRADE = ["symbol", "trade_id"]


def failed_messages(topic: DataFrame) -> DataFrame:
    """Unreadable records with what is left of their trade: its symbol from the
    key, its id from the text, if that part is whole."""
    written = F.regexp_replace(F.regexp_extract("msg_value", r'"trade_id":([^,]*),', 1), r"(?U)^\s+|\s+$", "")
    trade_id = F.when(written.rlike(r"^-?[0-9]+$"), written.try_cast("bigint"))
    return topic.filter(~is_readable()).select("*", F.upper("msg_key").alias("symbol"), trade_id.alias("trade_id")).select(*FAILED_COLUMNS)


def sort_out_failures(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Every unreadable record with its ``outcome``, and the archived trade's values if it can be replayed.

    ``DELIVERED`` trades reached the topic in another message, ``REPLAYED``
    ones are in the archive, ``REFETCH`` ones must be fetched again, and of
    ``UNKNOWN`` ones not even the id is left.  Only the trades of failed
    messages are looked up, so the topic's other trades are not shuffled when
    failures are few.
    """
    failed = materialize(failed_messages(topic))
    wanted = materialize(failed.filter(F.col("trade_id").isNotNull()).select(*TRADE).distinct())
    decoded = decode_trade_messages(topic).select(F.upper("symbol").alias("symbol"), "trade_id")
    delivered = decoded.join(wanted, TRADE).distinct().withColumn("_delivered", F.lit(True))
    values = F.struct("price", "quantity", "trade_time_ms")
    archived = (archive.withColumn("symbol", F.upper("symbol")).join(wanted, TRADE)
                .groupBy(*TRADE).agg(F.min_by(values, "id").alias("_archived")))
    outcome = (F.when(F.col("trade_id").isNull(), "UNKNOWN").when(F.col("_delivered"), "DELIVERED")
               .when(F.col("_archived").isNotNull(), "REPLAYED").otherwise("REFETCH"))
    found = failed.join(delivered, TRADE, "left").join(archived, TRADE, "left").withColumn("outcome", outcome)
    return found.select(*FAILED_COLUMNS, "outcome", *[F.when(F.col("outcome") == "REPLAYED", F.col(f"_archived.{c}")).alias(c)
                                                      for c in ("price", "quantity", "trade_time_ms")])


def replay_messages(sorted_out: DataFrame, archive: DataFrame) -> DataFrame:
    """One message in the topic's layout per trade to replay; the archive keeps no order ids."""
    wanted = sorted_out.filter(F.col("outcome") == "REPLAYED").select(*TRADE).distinct()
    side = F.min_by("is_buyer_maker", "id").alias("is_buyer_maker")
    values = F.min_by(F.struct("price", "quantity", "trade_time_ms"), "id").alias("v")
    trades = archive.withColumn("symbol", F.upper("symbol")).join(wanted, TRADE).groupBy(*TRADE).agg(values, side)
    price, quantity = F.col("v.price").cast("double"), F.col("v.quantity").cast("double")
    order_id = F.lit(None).cast("long")
    fields = {"event_type": F.lit("trade"), "price": price, "quantity": quantity, "notional_value": price * quantity,
              "buyer_order_id": order_id, "seller_order_id": order_id, "trade_time_ms": F.col("v.trade_time_ms"),
              "trade_time_iso": iso_from_millis("v.trade_time_ms"), "ingested_at": iso_now_text(F.current_timestamp())}
    return trades.withColumns(fields).select(*TRADE, "trade_time_ms", F.to_json(
        F.struct(*TRADE_COLUMNS), {"ignoreNullFields": "false"}).alias("msg_value"))
