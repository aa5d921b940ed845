WITH {{decoded}}, {{scored}}
SELECT count(*) FILTER (WHERE is_anomalous) AS active_alerts FROM flagged
