trades AS (
  SELECT *, trade_time_ms - ((trade_time_ms % 30000) + 30000) % 30000 AS ws
  FROM decoded WHERE trade_time_ms IS NOT NULL
),
stats AS (
  SELECT symbol, ws,
         sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
         avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
         avg(quantity) AS volume_mean, stddev_samp(quantity) AS volume_stddev,
         sum(quantity) AS total_volume, count(*) AS trade_count
  FROM trades GROUP BY symbol, ws
),
scored AS (
  SELECT t.*, s.vwap, s.total_volume, s.trade_count,
         CASE WHEN s.price_stddev > 0 THEN (t.price - s.price_mean) / s.price_stddev ELSE 0.0 END AS price_zscore,
         CASE WHEN s.volume_stddev > 0 THEN (t.quantity - s.volume_mean) / s.volume_stddev ELSE 0.0 END AS volume_zscore
  FROM trades t LEFT JOIN stats s ON t.symbol = s.symbol AND t.ws = s.ws
),
flagged AS (
  SELECT *, abs(price_zscore) > 3.0 AS is_anomalous,
         CASE WHEN abs(price_zscore) > 5.0 THEN 'CRITICAL' WHEN abs(price_zscore) > 3.0 THEN 'HIGH' ELSE 'NORMAL' END AS severity,
         CASE WHEN abs(price_zscore) > 3.0 THEN 'PRICE_ANOMALY' ELSE 'NORMAL' END AS alert_type,
         strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
         strftime(epoch_ms(ws + 30000), '%Y-%m-%d %H:%M:%S') AS window_end
  FROM scored
)
