WITH {{decoded}}, {{scored}}, {{kept}},
evidence AS (
  SELECT a.id, k.price, k.quantity, f.is_anomalous
  FROM aml_alerts a JOIN kept k ON upper(k.symbol) = upper(a.symbol)
    AND k.trade_time_ms * 1000 > epoch_us(a.created_at) - 300000000 AND k.trade_time_ms * 1000 <= epoch_us(a.created_at)
  LEFT JOIN flagged f ON f.msg_offset = k.msg_offset
  WHERE isfinite(k.price) AND isfinite(k.quantity)
),
facts AS (
  SELECT id, count(*) AS trades, min(price) AS low_price, max(price) AS high_price,
         sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, count(*) FILTER (is_anomalous) AS anomalous_trades
  FROM evidence GROUP BY id
)
SELECT a.id, a.alert_id, a.symbol, a.status, a.report_reference_id, coalesce(trades, 0) AS trades, low_price, high_price, vwap,
       coalesce(anomalous_trades, 0) AS anomalous_trades,
       (SELECT count(*) FROM audit_log l WHERE lower(l.alert_id) = lower(a.alert_id)) AS audit_events
FROM aml_alerts a LEFT JOIN facts f ON f.id = a.id
