"""Exchange frame ingest: drop control frames, parse, reject, normalize.

Every landed frame ends in exactly one of three places:

* dropped: binary frames, NULL payloads and payloads of at most one
  character once all white space is removed (keep-alives, stray bytes);
* rejected, with one reason: ``invalid_json``, ``not_object`` (also a
  ``data`` envelope holding a non-object), ``missing_key`` (any of
  ``s t p q T m`` absent or null; keys are case-sensitive) or ``bad_number``
  (``p`` or ``q`` not a finite decimal number);
* accepted, as a normalized 12-field trade.

Frames are parsed once into a variant, so the case-sensitive keys ``t``/``T``
and ``e``/``E`` are read by path without a struct schema's case folding, and
each payload is parsed exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.columns import is_one_json_value, iso_from_millis, iso_now_text
from tradewatch.sources.tables import accept_repeated_keys

REQUIRED_KEYS = ("s", "t", "p", "q", "T", "m")
TRADE_COLUMNS = ["event_type", "symbol", "trade_id", "price", "quantity", "notional_value",
                 "buyer_order_id", "seller_order_id", "trade_time_ms", "trade_time_iso",
                 "is_buyer_maker", "ingested_at"]
REJECT_REASONS = ("invalid_json", "not_object", "missing_key", "bad_number")

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _get(v: Column, key: str, typ: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", typ)


def _present(v: Column, key: str) -> Column:
    """Key present with a non-null value."""
    x = F.try_variant_get(v, f"$.{key}", "variant")
    return x.isNotNull() & ~F.is_variant_null(x)


def _number_text(v: Column, key: str) -> Column:
    """The value as text (strings as-is, numbers in JSON form)."""
    return _get(v, key, "string")


def _bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn``.

    Catalyst may copy a projected expression into every place that uses it
    (for example when a filter is pushed below the projection); binding the
    parsed frame through a one-element ``transform`` keeps it a single
    evaluation, so each payload is parsed once however many fields read it.
    """
    return F.transform(F.array(value), fn)[0]


def _finite_number(txt: Column) -> Column:
    val = txt.try_cast("double")
    return (F.coalesce(txt.rlike(DECIMAL_TEXT), F.lit(False)) & val.isNotNull()
            & ~F.isnan(val) & (F.abs(val) != F.lit(float("inf"))))


def _frame_result(parsed: Column, ingested_at: Column) -> Column:
    """Outcome and normalized trade fields of one parsed (non-dropped) frame."""
    def on_trade(t: Column) -> Column:
        missing = F.greatest(*[~_present(t, k) for k in REQUIRED_KEYS])
        p_txt, q_txt = _number_text(t, "p"), _number_text(t, "q")
        outcome = (F.when(parsed.isNull(), F.lit("invalid_json"))
                   .when(~F.coalesce(F.schema_of_variant(t).startswith("OBJECT"), F.lit(False)),
                         F.lit("not_object"))
                   .when(missing, F.lit("missing_key"))
                   .when(~_finite_number(p_txt) | ~_finite_number(q_txt), F.lit("bad_number"))
                   .otherwise(F.lit("accepted")))
        price, qty = p_txt.try_cast("double"), q_txt.try_cast("double")
        ms = _get(t, "T", "bigint")
        return F.struct(
            outcome.alias("outcome"),
            F.lit("trade").alias("event_type"),
            _get(t, "s", "string").alias("symbol"),
            _get(t, "t", "bigint").alias("trade_id"),
            price.alias("price"),
            qty.alias("quantity"),
            (price * qty).alias("notional_value"),
            _get(t, "b", "bigint").alias("buyer_order_id"),
            _get(t, "a", "bigint").alias("seller_order_id"),
            ms.alias("trade_time_ms"),
            iso_from_millis(ms).alias("trade_time_iso"),
            _get(t, "m", "boolean").alias("is_buyer_maker"),
            ingested_at.alias("ingested_at"))

    def on_parsed(v: Column) -> Column:
        data = F.try_variant_get(v, "$.data", "variant")
        return _bind(F.when(data.isNotNull(), data).otherwise(v), on_trade)
    return _bind(parsed, on_parsed)


def classify_frames(frames: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Frames with ``outcome`` ('dropped', a reject reason or 'accepted') and,
    in the struct ``r``, the normalized trade fields (meaningful when accepted).

    ``ingested_at`` defaults to the processing time of the job, as ISO text.
    """
    accept_repeated_keys(frames.sparkSession)
    payload = F.col("payload")
    dropped = F.coalesce((F.col("frame_kind") == "binary") | payload.isNull()
                         | (F.char_length(F.regexp_replace(payload, r"(?U)\s", "")) <= 1), F.lit(False))
    stamp = ingested_at if ingested_at is not None else iso_now_text(F.current_timestamp())
    result = F.when(~dropped, _frame_result(F.when(is_one_json_value(payload), F.try_parse_json(payload)), stamp))
    return (frames.withColumn("r", result)
            .withColumn("outcome", F.coalesce(F.col("r.outcome"), F.lit("dropped"))))


def normalize_trades(accepted: DataFrame) -> DataFrame:
    """The 12-field normalized trade of each accepted, classified frame."""
    return accepted.select("*", *[F.col(f"r.{c}").alias(c) for c in TRADE_COLUMNS]).drop("r")


def trade_messages(trades: DataFrame) -> DataFrame:
    """Keyed JSON messages of normalized trades; NULL fields are kept as null."""
    return trades.select(
        "frame_id", F.col("symbol").alias("msg_key"),
        F.to_json(F.struct(*TRADE_COLUMNS), {"ignoreNullFields": "false"}).alias("msg_value"),
        "trade_time_ms", "trade_id")
