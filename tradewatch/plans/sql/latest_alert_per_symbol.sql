SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, id DESC) AS rn FROM aml_alerts
) WHERE rn = 1
