WITH p AS (
  SELECT * FROM aml_alerts
  WHERE created_at <= (SELECT max(created_at) FROM aml_alerts)
    AND status IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED')
)
SELECT symbol, count(*) AS pending, count(*) FILTER (WHERE status = 'OPEN') AS open,
       count(*) FILTER (WHERE status = 'UNDER_REVIEW') AS under_review,
       count(*) FILTER (WHERE status = 'ESCALATED') AS escalated,
       min(created_at) AS oldest_created_at,
       (epoch_us((SELECT max(created_at) FROM aml_alerts)) - epoch_us(min(created_at))) / 3600000000.0 AS max_wait_hours
FROM p GROUP BY symbol
