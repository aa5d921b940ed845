SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS rank, *
FROM aml_alerts ORDER BY created_at DESC, id DESC LIMIT 50
