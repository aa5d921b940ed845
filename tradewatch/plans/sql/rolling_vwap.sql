WITH {{decoded}},
t AS (SELECT * FROM decoded WHERE symbol IS NOT NULL AND trade_time_ms IS NOT NULL
        AND price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(price))
SELECT a.msg_offset, a.symbol, a.trade_id, a.trade_time_ms,
       sum(b.price * b.quantity) / nullif(sum(b.quantity), 0) AS rolling_vwap,
       count(*) AS rolling_count
FROM t a JOIN t b ON a.symbol = b.symbol
  AND b.trade_time_ms > a.trade_time_ms - 30000 AND b.trade_time_ms <= a.trade_time_ms
GROUP BY a.msg_offset, a.symbol, a.trade_id, a.trade_time_ms
