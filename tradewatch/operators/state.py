"""Latest value per symbol, its expiry, the running anomaly count and as-of lookups.

The live system keeps a key/value cache: last write wins per symbol, values
expire after a lifetime, and a counter grows with every anomaly.  Here the
same state is derived from scored trades, at one moment (``as_of``) or at
each probe's own moment.

As-of lookups never sort a whole symbol history in one task: values are
collapsed to one row per (symbol, millisecond), time is cut into slices as
wide as the lifetime, and each value is copied into the following slice so
a probe finds every value that can still be live inside its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT, SurveillanceConfig
from tradewatch.functions.columns import FIRST_MS, LAST_MS, millis_to_ts, usable_ms
from tradewatch.operators.joins import join_small, materialize

LATEST_COLUMNS = ["symbol", "vwap", "zscore", "is_anomalous", "updated_at"]


def _write_order() -> Column:
    return F.struct("trade_time_ms", "trade_id", "msg_offset")


def latest_per_symbol(scored: DataFrame) -> DataFrame:
    """Last write wins per upper-cased symbol, ordered by (trade time, trade id, offset).

    ``updated_at`` is NULL when the latest trade's time is no instant (beyond
    year 9999); such a value counts for no moment in :func:`latest_as_of`.
    """
    payload = F.struct("vwap", F.col("price_zscore").alias("zscore"), "is_anomalous", "trade_time_ms")
    return (scored.filter(F.col("symbol").isNotNull())
            .groupBy(F.upper("symbol").alias("symbol"))
            .agg(F.max_by(payload, _write_order()).alias("s"))
            .select("symbol", "s.vwap", "s.zscore", "s.is_anomalous",
                    millis_to_ts("s.trade_time_ms").alias("updated_at")))


def _as_of_micros(as_of) -> Column:
    return F.unix_micros(F.lit(as_of).cast("timestamp"))


def _traded_by(as_of) -> Column:
    """Whether a trade's time is at or before ``as_of``, compared in whole milliseconds."""
    return F.col("trade_time_ms") <= F.unix_millis(F.lit(as_of).cast("timestamp"))


def latest_as_of(scored: DataFrame, as_of, cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """Latest value per symbol written at or before ``as_of`` and still live."""
    at = _as_of_micros(as_of)
    ttl_us = cfg.latest_ttl_seconds * 1_000_000
    upto = scored.filter(_traded_by(as_of))
    return (latest_per_symbol(upto)
            .filter(F.unix_micros("updated_at") > at - F.lit(ttl_us)))


def active_alert_count(scored: DataFrame, as_of=None) -> DataFrame:
    """One row: anomalies ever scored up to ``as_of`` (all when None)."""
    cond = F.col("is_anomalous")
    if as_of is not None:
        cond = cond & _traded_by(as_of)
    return scored.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("active_alerts"))


def dashboard(watched: DataFrame, live: DataFrame, active: DataFrame) -> DataFrame:
    """Every watched symbol, its live VWAP and z-score (NULL if none), and the
    anomaly count.  ``active`` is a one-row aggregate; its single value is
    fetched and added as a constant column."""
    count = active.first()["active_alerts"]
    return (watched.select("symbol", F.upper("symbol").alias("_k"))
            .join(live.select(F.col("symbol").alias("_k"), "vwap", "zscore"), "_k", "left")
            .select("symbol", "vwap", "zscore", F.lit(count).cast("long").alias("active_alerts")))


def collapse_per_milli(scored: DataFrame) -> DataFrame:
    """One value row per (upper-cased symbol, millisecond): the last write of it."""
    payload = F.struct("vwap", F.col("price_zscore").alias("zscore"), "is_anomalous")
    return (scored.filter(F.col("symbol").isNotNull())
            .groupBy(F.upper("symbol").alias("key"), "trade_time_ms")
            .agg(F.max_by(payload, _write_order()).alias("v")))


def salt_hot_groups(probe_rows: DataFrame, value_rows: DataFrame, keys: list[str],
                    cfg: SurveillanceConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` so no group of ``keys`` gives one task more than
    ``cfg.probes_per_task`` probes.

    Groups with more probes are split: each probe goes to one of
    ``ceil(n / probes_per_task)`` salts by the hash of its id, and the group's
    value rows (bounded by the slice width) are copied to every salt.  The
    table of hot groups has one small row per hot group.
    """
    hot = materialize(
        probe_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > cfg.probes_per_task)
        .select(*keys, F.ceil(F.col("_n") / F.lit(cfg.probes_per_task)).cast("int").alias("_salts")))
    salts = F.col("_salts")
    probes = (join_small(probe_rows, hot, keys, "left", materialize_small=False)
              .withColumn("_salt", F.when(salts.isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64("probe_id"), salts).cast("int")))
              .drop("_salts"))
    values = (join_small(value_rows, hot, keys, "left", materialize_small=False)
              .withColumn("_salt", F.explode(F.when(salts.isNull(), F.array(F.lit(0)))
                                             .otherwise(F.sequence(F.lit(0), salts - 1))))
              .drop("_salts"))
    return probes, values


def lookup_as_of(values: DataFrame, probes: DataFrame, ttl_ms: int,
                 cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """For each probe ``(probe_id, key, at)``, the latest value of ``key``
    written at or before ``at`` and less than ``ttl_ms`` old.

    ``values`` has ``key``, ``trade_time_ms`` and a struct ``v``; the result
    has ``probe_id``, ``key``, ``at``, ``v`` (NULL on a miss), ``updated_at``
    and any other probe columns packed in the struct ``p``.
    """
    extra = [c for c in probes.columns if c not in ("probe_id", "key", "at")]
    probes = probes.select("probe_id", "key", "at",
                           (F.struct(*extra) if extra else F.lit(None).cast("boolean")).alias("p"))
    ttl_us = ttl_ms * 1000
    slice_of_ms = F.floor(F.col("trade_time_ms") / F.lit(ttl_ms)).cast("long")
    vals = (values.filter(usable_ms("trade_time_ms").isNotNull())
            .withColumn("_slice", F.explode(F.array(slice_of_ms, slice_of_ms + 1)))
            .select("key", "_slice", (F.col("trade_time_ms") * 1000).alias("_t"), F.lit(0).alias("_kind"),
                    F.struct(F.col("v"), F.col("trade_time_ms").alias("ms")).alias("_val"),
                    F.lit(None).cast("long").alias("probe_id"), F.lit(None).cast("timestamp").alias("at"),
                    F.lit(None).cast(probes.schema["p"].dataType).alias("p")))
    prb = probes.select(
        "key", F.floor(F.unix_micros("at") / F.lit(ttl_us)).cast("long").alias("_slice"),
        F.unix_micros("at").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(vals.schema["_val"].dataType).alias("_val"),
        F.col("probe_id").cast("long").alias("probe_id"), "at", "p")
    prb, vals = salt_hot_groups(prb, vals, ["key", "_slice"], cfg)
    w = (Window.partitionBy("key", "_slice", "_salt").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (vals.unionByName(prb)
             .withColumn("_last", F.last("_val", ignorenulls=True).over(w))
             .filter(F.col("_kind") == 1))
    live = F.col("_last.ms") * 1000 > F.col("_t") - F.lit(ttl_us)
    return found.select(
        "probe_id", "key", "at", "p",
        F.when(live, F.col("_last.v")).alias("v"),
        F.when(live, millis_to_ts("_last.ms")).alias("updated_at"))


def running_count_as_of(event_ms: DataFrame, probes: DataFrame, slice_ms: int,
                        cfg: SurveillanceConfig = DEFAULT) -> DataFrame:
    """For each probe ``(probe_id, at)``, the number of events with time <= at.

    ``event_ms`` has one column ``trade_time_ms`` per event.  Whole slices
    before the probe's slice come from a prefix sum over per-slice totals
    (one small row per slice); the probe's own slice is counted by one task.
    """
    slice_us = slice_ms * 1000
    # Absurd times count as before or after everything else.
    ms = F.greatest(F.lit(FIRST_MS), F.least(F.lit(LAST_MS), "trade_time_ms"))
    ev = (event_ms.groupBy(ms.alias("trade_time_ms")).agg(F.count(F.lit(1)).alias("_w"))
          .select(F.floor(F.col("trade_time_ms") / F.lit(slice_ms)).cast("long").alias("_slice"),
                  (F.col("trade_time_ms") * 1000).alias("_t"), F.lit(0).alias("_kind"), "_w",
                  F.lit(None).cast("long").alias("probe_id"), F.lit(None).cast("timestamp").alias("at")))
    prb = probes.select(F.floor(F.unix_micros("at") / F.lit(slice_us)).cast("long").alias("_slice"),
                        F.unix_micros("at").alias("_t"), F.lit(1).alias("_kind"),
                        F.lit(0).cast("long").alias("_w"), F.col("probe_id").cast("long"), "at")
    # One small row per slice (with events or probes); the running total over
    # slices is a window over that small table, bounded by the time span.
    per_slice = ev.select("_slice", "_w").unionByName(prb.select("_slice", "_w")) \
        .groupBy("_slice").agg(F.sum("_w").alias("_n"))
    prefix = per_slice.select(
        "_slice", (F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")).alias("_before"))
    prb_salted, ev_salted = salt_hot_groups(prb, ev, ["_slice"], cfg)
    w = (Window.partitionBy("_slice", "_salt").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (ev_salted.unionByName(prb_salted).withColumn("_in", F.sum("_w").over(w))
              .filter(F.col("_kind") == 1))
    return (join_small(within, prefix, "_slice", "left")
            .select("probe_id", "at",
                    (F.coalesce("_before", F.lit(0)) + F.col("_in")).cast("long").alias("count")))
