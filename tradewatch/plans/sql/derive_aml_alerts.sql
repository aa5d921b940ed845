-- except: alert_id, created_at
WITH {{decoded}}, {{scored}},
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY msg_offset) AS rn
    FROM flagged WHERE is_anomalous AND symbol IS NOT NULL AND trade_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT symbol, trade_id, alert_type, severity,
       price::VARCHAR::DECIMAL(20,8) AS price_at_alert, quantity::VARCHAR::DECIMAL(20,8) AS volume_at_alert,
       notional_value::VARCHAR::DECIMAL(20,2) AS notional_at_alert,
       price_zscore::VARCHAR::DECIMAL(10,4) AS zscore_at_alert, NULL::DECIMAL(10,6) AS anomaly_score,
       false AS regulatory_threshold_breached, false AS fintrac_reportable, NULL::VARCHAR AS report_reference_id,
       'OPEN' AS status, NULL::VARCHAR AS reviewed_by, NULL::TIMESTAMPTZ AS reviewed_at, NULL::VARCHAR AS notes
FROM first
WHERE length(symbol) <= 20 AND isfinite(price) AND isfinite(quantity) AND isfinite(price_zscore)
  AND (notional_value IS NULL OR isfinite(notional_value))
