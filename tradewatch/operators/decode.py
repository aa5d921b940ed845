"""Decoding of trade-topic records into typed trades.

The topic carries one JSON object per trade.  Decoding uses a fixed schema:
fields that are absent, JSON null or of the wrong type become NULL, a value
that is not a JSON object gives all fields NULL, and the token ``NaN`` reads
as the double NaN.  Repeated messages stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.columns import is_one_json_value, millis_to_ts

TRADE_MESSAGE_SCHEMA = (
    "event_type string, symbol string, trade_id bigint, price double, quantity double, "
    "notional_value double, is_buyer_maker boolean, trade_time_ms bigint, "
    "trade_time_iso string, ingested_at string")

# Text fields are read as variants so that a number or object given where
# text is expected decodes to NULL instead of its JSON text.
TEXT_FIELDS = ("event_type", "symbol", "trade_time_iso", "ingested_at")
_PARSE_SCHEMA = ", ".join(
    f"{name} variant" if name in TEXT_FIELDS else f"{name} {typ}"
    for name, typ in (f.split(" ", 1) for f in TRADE_MESSAGE_SCHEMA.split(", ")))

DECODED_COLUMNS = [
    "msg_offset", "msg_time", "event_type", "symbol", "trade_id", "price", "quantity",
    "notional_value", "is_buyer_maker", "trade_time_ms", "trade_time", "trade_time_iso",
    "ingested_at",
]

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


NUMBER_FIELDS = ("price", "quantity", "notional_value")


def _given_as_text(name: str) -> Column:
    """Whether a field's value is a quoted NaN or infinity."""
    value = F.col("msg_value")
    return (value.contains('NaN"') | value.contains('Infinity"') | value.contains('INF"')) & value.rlike(f'"{name}"\\s*:\\s*"')


ORDER_ID_FIELDS = "buyer_order_id bigint, seller_order_id bigint"


def is_readable(value: str = "msg_value") -> Column:
    """Whether a message is a JSON object, so that it can be decoded."""
    return F.coalesce(F.col(value).rlike(r"^\s*\{") & is_one_json_value(value), F.lit(False))


def decode_trade_messages(topic: DataFrame, keep: tuple[str, ...] = (),
                          with_order_ids: bool = False) -> DataFrame:
    """One typed row per topic record, with ``trade_time`` as a timestamp.

    ``keep`` names extra topic columns to carry along (e.g. ``msg_value``);
    ``with_order_ids`` also decodes the buyer and seller order ids, which the
    scoring job does not read.
    """
    schema = _PARSE_SCHEMA + (", " + ORDER_ID_FIELDS if with_order_ids else "")
    message = F.when(is_one_json_value("msg_value"), F.from_json("msg_value", schema, _JSON_OPTIONS))
    # Spark copies a projected expression into every filter and column that uses it, but never one
    # that makes rows: exploding a single element parses each message once.
    parsed = topic.select(
        "msg_offset", "msg_time", *keep, F.explode(F.array(message)).alias("m"),
        *[_given_as_text(c).alias(f"_{c}_text") for c in NUMBER_FIELDS])

    def field(c: str):
        if c == "trade_time":
            return millis_to_ts("m.trade_time_ms").alias("trade_time")
        if c in TEXT_FIELDS:
            v = F.col(f"m.{c}")
            return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).alias(c)
        if c in NUMBER_FIELDS:  # "NaN" in quotes is a text, though the reader takes it for a number
            odd = F.isnan(f"m.{c}") | (F.abs(f"m.{c}") == float("inf"))
            return F.when(~F.coalesce(odd & F.col(f"_{c}_text"), F.lit(False)), F.col(f"m.{c}")).alias(c)
        return F.col(f"m.{c}").alias(c)
    fields = [field(c) for c in DECODED_COLUMNS[2:]]
    orders = [F.col("m.buyer_order_id").alias("buyer_order_id"),
              F.col("m.seller_order_id").alias("seller_order_id")] if with_order_ids else []
    # Spark takes a variant for kilobytes, and so the columns beside it for next to nothing: joins
    # would broadcast a topic of any size.  A row of plain types of its own is estimated fairly.
    typed = parsed.select("msg_offset", "msg_time", *keep, F.explode(F.array(F.struct(*fields, *orders))).alias("t"))
    return typed.select("msg_offset", "msg_time", *keep, "t.*")
