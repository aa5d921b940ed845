WITH {{decoded}}, {{scored}}, {{latest}}
SELECT i.symbol, l.vwap, l.zscore,
       (SELECT count(*) FILTER (WHERE is_anomalous) FROM flagged) AS active_alerts
FROM instruments i LEFT JOIN live l ON upper(i.symbol) = l.symbol
WHERE i.watched
