"""Trade-level analytics over decoded or scored topic records.

All of these are aggregations or bounded windows: grouping uses partial
(map-side) aggregation, top-k per group uses a window rank limit that Spark
applies before the shuffle, and range windows are cut into fixed time slices
so no symbol's full history is ever sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.functions.columns import millis_to_ts, safe_ratio, window_start_ms


KEPT_COLUMNS = ("msg_offset", "price", "quantity", "notional_value", "is_buyer_maker", "trade_time_ms", "trade_time_iso", "ingested_at")


def dedup_trades(decoded: DataFrame, extra: tuple[str, ...] = (), columns: tuple[str, ...] = KEPT_COLUMNS) -> DataFrame:
    """One row per exact (symbol, trade_id): the copy ingested first, then the
    smallest offset; ``copies`` counts the records of that trade.  ``columns``
    and ``extra`` name the decoded columns to keep."""
    keyed = decoded.filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    ingested = F.try_to_timestamp(F.col("ingested_at"))
    order = F.struct(ingested.isNull().alias("late"), ingested.alias("at"), F.col("msg_offset").alias("o"))
    payload = F.struct(*columns, *extra)
    return (keyed.groupBy("symbol", "trade_id")
            .agg(F.min_by(payload, order).alias("k"), F.count(F.lit(1)).alias("copies"))
            .select("symbol", "trade_id", "k.*", "copies"))


def duplicate_trade_messages(decoded_with_value: DataFrame) -> DataFrame:
    """Trades held by two or more records, with how many distinct texts they carry.

    Two partial aggregations (by text, then by trade) count distinct texts
    without expanding the input.  Texts are grouped by their SHA-256 digest,
    so the shuffle moves 32 bytes per record instead of the message text.
    """
    keyed = decoded_with_value.filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    digest = F.unhex(F.sha2(F.col("msg_value"), 256)).alias("digest")
    per_value = keyed.groupBy("symbol", "trade_id", digest).agg(
        F.count(F.lit(1)).alias("n"), F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    return (per_value.groupBy("symbol", "trade_id")
            .agg(F.sum("n").alias("copies"), F.min("lo").alias("first_offset"),
                 F.max("hi").alias("last_offset"), F.count(F.lit(1)).alias("distinct_values"))
            .filter(F.col("copies") >= 2))


def late_trade_report(decoded: DataFrame, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Records appended at or after the end of their trade's window."""
    end_ms = F.try_add("trade_time_ms", F.lit(cfg.window_ms) - F.pmod("trade_time_ms", F.lit(cfg.window_ms)))
    return (decoded.withColumn("_end_ms", end_ms)
            .filter(F.unix_millis("msg_time") >= F.col("_end_ms"))
            .select("msg_offset", "symbol", "trade_id", millis_to_ts("_end_ms").alias("window_end"),
                    "msg_time", F.try_subtract(F.unix_millis("msg_time"), "_end_ms").alias("lateness_ms")))


def check_notional_values(decoded: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Records whose notional value disagrees with price times quantity."""
    n, e = F.col("notional_value"), F.col("expected")
    one_null = n.isNull() != e.isNull()
    both = n.isNotNull() & e.isNotNull()
    nan_mismatch = F.isnan(n) != F.isnan(e)
    far = (~F.isnan(n) & ~F.isnan(e) & ~(n == e)
           & (F.abs(n - e) > F.lit(rel_tol) * F.greatest(F.abs(n), F.abs(e))))
    return (decoded.filter(F.col("trade_id").isNotNull())
            .withColumn("expected", F.col("price") * F.col("quantity"))
            .filter(one_null | (both & (nan_mismatch | far)))
            .select("msg_offset", "symbol", "trade_id", "price", "quantity", "notional_value", "expected"))


def daily_vwap(deduped: DataFrame) -> DataFrame:
    """VWAP, volume and trade count per upper-cased symbol and UTC day."""
    p, q = F.col("price"), F.col("quantity")
    priced = p.isNotNull() & q.isNotNull() & ~F.isnan(p)
    return (deduped.filter(F.col("trade_time_ms").isNotNull() & F.col("symbol").isNotNull())
            .groupBy(F.upper("symbol").alias("symbol"),
                     F.to_date(millis_to_ts("trade_time_ms")).alias("trade_date"))
            .agg(F.sum(F.when(priced, p * q)).alias("_pq"),
                 F.sum(F.when(priced, q)).alias("total_volume"),
                 F.count(F.lit(1)).alias("trade_count"))
            .select("symbol", "trade_date", safe_ratio("_pq", "total_volume").alias("vwap"),
                    "total_volume", "trade_count"))


def rolling_vwap(decoded: DataFrame, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """For each trade, VWAP of its symbol over (t - window, t].

    Trades are first collapsed to one row per (symbol, millisecond), and time
    is cut into windows.  What a moment looks back on is then the start of its
    own window up to it, and the end of the window before, from the same
    distance on.  Both are running sums, one forwards and one backwards, so a
    crowded minute costs no more per trade than a quiet one.
    """
    p, q = F.col("price"), F.col("quantity")
    trades = decoded.filter(F.col("symbol").isNotNull() & F.col("trade_time_ms").isNotNull()
                            & p.isNotNull() & q.isNotNull() & ~F.isnan(p))
    start = window_start_ms("trade_time_ms", cfg.window_ms)
    per_ms = trades.groupBy("symbol", "trade_time_ms").agg(
        F.struct(F.sum(p * q).alias("pq"), F.sum(q).alias("qty"), F.count(F.lit(1)).alias("n")).alias("own"))
    here = per_ms.select("symbol", "trade_time_ms", start.alias("window"), "own",
                         F.lit(None).cast(per_ms.schema["own"].dataType).alias("before"))
    later = per_ms.select("symbol", "trade_time_ms", F.try_add(start, F.lit(cfg.window_ms)).alias("window"),
                          F.lit(None).cast(per_ms.schema["own"].dataType).alias("own"), F.col("own").alias("before"))
    within, is_own = F.pmod("trade_time_ms", F.lit(cfg.window_ms)), F.col("own").isNotNull()
    group = Window.partitionBy("symbol", "window")
    forwards = group.orderBy(within).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = (group.orderBy(within.desc(), is_own.desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def total(name: str) -> Column:
        return (F.sum(f"own.{name}").over(forwards) + F.coalesce(F.sum(f"before.{name}").over(backwards), F.lit(0))).alias(name)

    rolled = (here.unionByName(later)
              .select("symbol", "trade_time_ms", is_own.alias("is_own"), total("pq"), total("qty"), total("n"))
              .filter("is_own")
              .select("symbol", "trade_time_ms", safe_ratio("pq", "qty").alias("rolling_vwap"),
                      F.col("n").alias("rolling_count")))
    return (trades.select("msg_offset", "symbol", "trade_id", "trade_time_ms")
            .join(rolled, ["symbol", "trade_time_ms"], "inner")
            .select("msg_offset", "symbol", "trade_id", "trade_time_ms", "rolling_vwap", "rolling_count"))


def busiest_windows(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windows with the most trades per exact symbol."""
    rank = Window.partitionBy("symbol").orderBy(
        F.desc("trade_count"), F.desc_nulls_last("total_volume"), F.asc("window_start_ms"))
    return (stats.filter(F.col("symbol").isNotNull())
            .withColumn("rank", F.row_number().over(rank))
            .filter(F.col("rank") <= k)
            .select("symbol", F.col("rank").cast("int").alias("rank"),
                    millis_to_ts("window_start_ms").alias("window_start"), "trade_count",
                    "total_volume", "vwap"))


def anomaly_rate_by_symbol_hour(scored: DataFrame) -> DataFrame:
    """Hourly trades, anomalies and severity counts per upper-cased symbol."""
    return (scored.filter(F.col("symbol").isNotNull())
            .groupBy(F.upper("symbol").alias("symbol"),
                     F.date_trunc("hour", millis_to_ts("trade_time_ms")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(F.col("is_anomalous")).alias("anomalies"),
                 F.count_if(F.col("severity") == "HIGH").alias("high"),
                 F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("trades")))


def ingest_latency_percentiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of append delay per upper-cased symbol.

    ``percentile_approx`` merges fixed-size quantile sketches, so a hot
    symbol costs the same memory as a quiet one.
    """
    delay = F.try_subtract(F.unix_millis("msg_time"), "trade_time_ms")
    qs = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (decoded.filter(F.col("symbol").isNotNull() & F.col("trade_time_ms").isNotNull())
            .groupBy(F.upper("symbol").alias("symbol"))
            .agg(F.count(F.lit(1)).alias("records"), qs.alias("q"))
            .select("symbol", "records", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


def missing_ranges(known: DataFrame, ids_per_slice: int = 1_000_000) -> DataFrame:
    """Unbroken runs of unknown ids between known ``(symbol, trade_id)`` rows.

    Ids are compared within slices, and slices by their first and last id, so
    the busiest symbol is spread over many tasks.
    """
    ids = (known.filter(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
           .select(F.upper("symbol").alias("symbol"), "trade_id").distinct()
           .withColumn("_slice", F.floor(F.col("trade_id") / F.lit(ids_per_slice))))
    before = F.lag("trade_id").over(Window.partitionBy("symbol", "_slice").orderBy("trade_id"))
    within = ids.select("symbol", before.alias("low"), F.col("trade_id").alias("high"))
    edges = ids.groupBy("symbol", "_slice").agg(F.min("trade_id").alias("high"), F.max("trade_id").alias("last"))
    between = edges.select("symbol", F.lag("last").over(Window.partitionBy("symbol").orderBy("_slice")).alias("low"), "high")
    return within.unionByName(between).filter(F.col("high") - F.col("low") > 1).select(
        "symbol", (F.col("low") + 1).alias("first_missing"), (F.col("high") - 1).alias("last_missing"),
        (F.col("high") - F.col("low") - 1).alias("missing"))
