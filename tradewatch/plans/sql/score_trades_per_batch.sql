-- except: computed_at
WITH {{decoded}},
pos AS (SELECT msg_offset, (row_number() OVER (ORDER BY msg_offset, topic_partition) - 1) // 1000 AS batch_id
        FROM trade_topic),
trades AS (
  SELECT d.*, p.batch_id, d.trade_time_ms - ((d.trade_time_ms % 30000) + 30000) % 30000 AS ws
  FROM decoded d JOIN pos p USING (msg_offset) WHERE d.trade_time_ms IS NOT NULL
),
stats AS (
  SELECT batch_id, symbol, ws, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
         avg(price) AS pm, stddev_samp(price) AS psd, avg(quantity) AS vm, stddev_samp(quantity) AS vsd
  FROM trades GROUP BY ALL
),
z AS (
  SELECT t.*, s.vwap,
         CASE WHEN s.psd > 0 THEN (t.price - s.pm) / s.psd ELSE 0.0 END AS price_zscore,
         CASE WHEN s.vsd > 0 THEN (t.quantity - s.vm) / s.vsd ELSE 0.0 END AS volume_zscore
  FROM trades t LEFT JOIN stats s ON t.batch_id = s.batch_id AND t.symbol = s.symbol AND t.ws = s.ws
)
SELECT msg_offset, symbol, trade_id, price, quantity, notional_value, vwap, price_zscore, volume_zscore,
       abs(price_zscore) > 3.0 AS is_anomalous,
       CASE WHEN abs(price_zscore) > 5.0 THEN 'CRITICAL' WHEN abs(price_zscore) > 3.0 THEN 'HIGH' ELSE 'NORMAL' END AS severity,
       CASE WHEN abs(price_zscore) > 3.0 THEN 'PRICE_ANOMALY' ELSE 'NORMAL' END AS alert_type,
       strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(epoch_ms(ws + 30000), '%Y-%m-%d %H:%M:%S') AS window_end,
       trade_time_iso, batch_id::BIGINT AS batch_id
FROM z
