"""Decoding topic records: absent, null, wrong-typed and unparsable values."""

from __future__ import annotations

import math

import pytest

from tradewatch.operators.decode import decode_trade_messages
from tradewatch.operators.scoring import score_trades
from tradewatch.plans import trades
from tradewatch.sources.tables import read_table

TOPIC = "msg_offset bigint, msg_time timestamp, msg_value string"

# Made-up topic records, including malformed ones.
ROWS = [
    (1, None, '{"event_type": "trade", "symbol": "korvusdq", "trade_id": 7, "price": NaN, '
              '"quantity": 2.5, "trade_time_ms": 1772409600000, "is_buyer_maker": true}'),
    (2, None, '{"symbol": 12, "trade_id": "7", "price": "abc", "ingested_at": {"a": 1}}'),
    (3, None, '{"symbol": "X", "trade_id": 9, "pri'),
    (4, None, ''),
    (5, None, '[1]'),
    (6, None, '{"symbol": null, "trade_time_ms": null}'),
]


def test_decode_edge_cases(spark):
    got = {r.msg_offset: r for r in decode_trade_messages(spark.createDataFrame(ROWS, TOPIC)).collect()}
    assert len(got) == len(ROWS)
    one = got[1]
    assert one.symbol == "korvusdq" and one.trade_id == 7 and math.isnan(one.price)
    assert one.trade_time is not None and one.is_buyer_maker is True
    two = got[2]
    assert (two.symbol, two.trade_id, two.price, two.ingested_at) == (None, None, None, None)
    for k in (3, 4, 5, 6):
        r = got[k]
        assert r.symbol is None and r.trade_id is None and r.trade_time_ms is None and r.trade_time is None


def test_only_whole_json_with_typed_values(spark):
    good = '{"symbol": "X", "price": 2.5, "quantity": NaN, "trade_time_ms": 5}'
    values = [good, good + " x", good + "}", good.replace('"', "'"), good.replace("2.5", '"NaN"'),
              good.replace("5}", "9223372036854775807}")]
    topic = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)],
                                  "msg_offset bigint, msg_time timestamp, msg_value string")
    rows = {r.msg_offset: r for r in decode_trade_messages(topic).collect()}
    assert rows[0].price == 2.5 and rows[0].quantity != rows[0].quantity
    assert all(rows[i].symbol is None for i in (1, 2, 3))
    assert rows[4].symbol == "X" and rows[4].price is None
    assert rows[5].trade_time_ms == 9223372036854775807 and rows[5].trade_time is None
    assert score_trades(decode_trade_messages(topic)).filter("msg_offset = 5").first().window_end is None


@pytest.mark.parametrize("job", [trades.dedup_trades, trades.window_statistics, trades.daily_vwap])
def test_each_message_is_parsed_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def _estimated_bytes(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_decoded_columns_keep_a_fair_share_of_the_size(spark, sf001):
    columns = trades.decoded_topic(spark, sf001).select("symbol", "trade_id", "trade_time_ms")
    assert _estimated_bytes(columns) * 20 > _estimated_bytes(read_table(spark, sf001, "trade_topic"))
