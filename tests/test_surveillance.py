"""Wash-trade patterns against a brute-force check."""

from __future__ import annotations

from itertools import combinations

from tradewatch.config import SurveillanceConfig
from tradewatch.operators import surveillance as sv

TRADES = ("symbol string, trade_id bigint, msg_offset bigint, trade_time_ms bigint, price double, "
          "quantity double, is_buyer_maker boolean, buyer_order_id bigint, seller_order_id bigint")

# Made-up trades: a self match, an order on both sides, round trips (one across
# a 60-second slice edge), a same-side repeat, a too-slow repeat and odd rows.
ROWS = [
    ("AAA", 1, 1, 1_000, 10.0, 1.0, True, 50, 50),
    ("AAA", 2, 2, 2_000, 11.0, 2.0, True, 60, 61),
    ("AAA", 3, 3, 3_000, 12.0, 3.0, False, 62, 60),
    ("AAA", 4, 4, 59_000, 13.0, 4.0, True, 70, 71),
    ("AAA", 5, 5, 61_000, 13.0, 4.0, False, 72, 73),
    ("AAA", 6, 6, 70_000, 14.0, 5.0, True, 74, 75),
    ("AAA", 7, 7, 71_000, 14.0, 5.0, True, 76, 77),
    ("AAA", 8, 8, 90_000, 15.0, 6.0, True, 78, 79),
    ("AAA", 9, 9, 99_000, 15.0, 6.0, False, 80, 81),
    ("BBB", 10, 10, 59_500, 13.0, 4.0, False, 82, 83),
    ("AAA", 11, 11, None, 13.0, 4.0, False, None, None),
    ("AAA", 12, 12, 120_000, float("nan"), 4.0, False, 84, 85),
]


def brute_force(rows, gap):
    found = set()
    for r in rows:
        if r[7] is not None and r[7] == r[8]:
            found.add((r[1], "self_match"))
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[7] is not None and a[7] == b[8]:
                found.add((a[1], "order_on_both_sides"))
                found.add((b[1], "order_on_both_sides"))
    shaped = [r for r in rows if r[3] is not None and r[4] == r[4]]
    for r in shaped:
        prev = [p for p in shaped if p[0] == r[0] and p[4] == r[4] and p[5] == r[5]
                and p[6] != r[6] and (p[3], p[1]) < (r[3], r[1])]
        if prev:
            p = max(prev, key=lambda x: (x[3], x[1]))
            if r[3] - p[3] <= gap:
                found.add((r[1], "round_trip"))
    return found


def test_wash_patterns_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, TRADES)
    got = {(r.trade_id, r.reason) for r in sv.wash_trade_patterns(df, 5_000).collect()}
    assert got == brute_force(ROWS, 5_000)
    assert (5, "round_trip") in got and (7, "round_trip") not in got and (9, "round_trip") not in got


def test_wash_patterns_with_wide_gap(spark):
    df = spark.createDataFrame(ROWS, TRADES)
    got = {(r.trade_id, r.reason) for r in sv.wash_trade_patterns(df, 20_000, SurveillanceConfig()).collect()}
    assert got == brute_force(ROWS, 20_000)
