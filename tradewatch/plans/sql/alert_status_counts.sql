SELECT status, severity, symbol, count(*) AS alerts, count(*) FILTER (WHERE fintrac_reportable) AS reportable,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM aml_alerts GROUP BY status, severity, symbol
