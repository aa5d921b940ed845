WITH {{decoded}}, {{scored}}
SELECT upper(symbol) AS symbol, date_trunc('hour', epoch_ms(trade_time_ms))::TIMESTAMPTZ AS hour_start,
       count(*) AS trades, count(*) FILTER (WHERE is_anomalous) AS anomalies,
       count(*) FILTER (WHERE severity = 'HIGH') AS high,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       (count(*) FILTER (WHERE is_anomalous))::DOUBLE / count(*) AS anomaly_rate
FROM flagged WHERE symbol IS NOT NULL GROUP BY 1, 2
