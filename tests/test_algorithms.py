"""Scale-minded algorithms against brute force on small inputs."""

from __future__ import annotations

import math
import random

import pytest

from pyspark.sql import functions as F

from tradewatch.config import SurveillanceConfig
from tradewatch.operators import trade_analytics as ta
from tradewatch.operators.joins import number_in_order
from tradewatch.plans.trades import decoded_topic


def test_number_in_order_matches_sort(spark):
    rng = random.Random(7)
    offsets = sorted(rng.sample(range(0, 5_000), 600))
    rows = [(o, rng.randint(0, 3)) for o in offsets] + [(offsets[10], 9)]  # a tie on the offset
    df = spark.createDataFrame(rows, "msg_offset bigint, topic_partition int")
    got = {(r.msg_offset, r.topic_partition): r.position
           for r in number_in_order(df, "msg_offset", "topic_partition", bucket_size=64).collect()}
    expected = {k: i for i, k in enumerate(sorted(rows))}
    assert got == expected


def test_rolling_vwap_matches_brute_force(spark):
    rng = random.Random(5)
    nan = float("nan")
    # Made-up trades, many on window edges and on shared milliseconds; one quantity is NaN, some sum to 0.
    times = [30_000 * rng.randint(-1, 3) + rng.choice([0, 1, 29_999, rng.randint(0, 29_999)]) for _ in range(300)]
    rows = [(i, rng.choice("AB"), i, ms, rng.uniform(1, 9), rng.choice([0.0, 1.5, 2.0])) for i, ms in enumerate(times)]
    rows += [(900, "A", 900, 45_000, 5.0, nan), (901, "C", 901, 7, 5.0, 0.0), (902, "C", 902, 2**63 - 1, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, trade_id long, trade_time_ms long, price double, quantity double")
    got = {r.msg_offset: r for r in ta.rolling_vwap(df).collect()}
    assert len(got) == len(rows)
    for offset, symbol, _, at, _, _ in rows:
        peers = [r for r in rows if r[1] == symbol and at - 30_000 < r[3] <= at]
        volume = sum(r[5] for r in peers)
        assert got[offset].rolling_count == len(peers)
        if volume == 0:
            assert got[offset].rolling_vwap is None
        else:
            want = sum(r[4] * r[5] for r in peers) / volume
            assert math.isclose(got[offset].rolling_vwap, want, rel_tol=1e-9) or (want != want and math.isnan(got[offset].rolling_vwap))


def test_latency_percentiles_within_one_percent(spark, sf001):
    decoded = decoded_topic(spark, sf001)
    got = {r.symbol: r for r in ta.ingest_latency_percentiles(decoded).collect()}
    delays = (decoded.filter(F.col("symbol").isNotNull() & F.col("trade_time_ms").isNotNull())
              .select(F.upper("symbol").alias("s"),
                      F.floor((F.unix_micros("msg_time") - F.col("trade_time_ms") * 1000) / 1000).alias("d"))
              .collect())
    by_symbol: dict[str, list[int]] = {}
    for r in delays:
        by_symbol.setdefault(r.s, []).append(r.d)
    for s, values in by_symbol.items():
        values.sort()
        n = len(values)
        assert got[s].records == n
        for q, v in ((0.5, got[s].p50_ms), (0.95, got[s].p95_ms), (0.99, got[s].p99_ms)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("probes_per_task", [200_000, 3])
def test_lookup_as_of_matches_brute_force(spark, probes_per_task):
    import datetime as dt
    from tradewatch.operators.state import lookup_as_of, running_count_as_of
    rng = random.Random(3)
    ttl = 300_000
    base = 1_772_409_600_000
    # Made-up value and probe times, dense around slice edges (multiples of ttl).
    value_ms = sorted({base + k * ttl + d for k in range(4) for d in (-1, 0, 1, 5_000, 299_999)}
                      | {base + rng.randint(0, 4 * ttl) for _ in range(40)})
    values = [("K", ms, float(i)) for i, ms in enumerate(value_ms)] + [("J", base + 10, 99.0)]
    vdf = spark.createDataFrame(values, "key string, trade_time_ms long, x double") \
        .select("key", "trade_time_ms", F.struct("x").alias("v"))
    probe_ms = [base + k * ttl + d for k in range(5) for d in (0, 1, 2, 299_999, 300_001)] + [base - 5]
    probes = [(i, "K", dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)) for i, ms in enumerate(probe_ms)]
    pdf = spark.createDataFrame(probes, "probe_id long, key string, at timestamp")
    cfg = SurveillanceConfig(probes_per_task=probes_per_task)
    got = {r.probe_id: (r.v.x if r.v else None) for r in lookup_as_of(vdf, pdf, ttl, cfg).collect()}
    for pid, _, at in probes:
        at_ms = int(at.timestamp() * 1000)
        live = [x for k, ms, x in values if k == "K" and ms <= at_ms and ms > at_ms - ttl]
        latest = max(((ms, x) for k, ms, x in values if k == "K" and ms <= at_ms), default=None)
        expected = latest[1] if latest and latest[1] in live else None
        assert got[pid] == expected, (pid, at_ms)
    events = spark.createDataFrame([(ms,) for ms in value_ms], "trade_time_ms long")
    counts = {r.probe_id: r["count"] for r in
              running_count_as_of(events, pdf.select("probe_id", "at"), ttl, cfg).collect()}
    for pid, _, at in probes:
        at_ms = int(at.timestamp() * 1000)
        assert counts[pid] == sum(1 for ms in value_ms if ms <= at_ms)


def test_salting_does_not_change_lookups(spark, sf001):
    from tradewatch.plans.state import lookup_symbols
    plain = {r.question_id: (r.vwap, r.zscore) for r in lookup_symbols(spark, sf001).collect()}
    salted = {r.question_id: (r.vwap, r.zscore)
              for r in lookup_symbols(spark, sf001, SurveillanceConfig(probes_per_task=2)).collect()}
    assert plain == salted
