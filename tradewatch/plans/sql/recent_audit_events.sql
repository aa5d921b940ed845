SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS rank, *
FROM audit_log ORDER BY created_at DESC, id DESC LIMIT 100
