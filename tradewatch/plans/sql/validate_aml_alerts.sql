SELECT id,
  CASE
    WHEN id IS NULL OR alert_id IS NULL OR symbol IS NULL OR alert_type IS NULL OR severity IS NULL
         OR created_at IS NULL THEN 'missing_required'
    WHEN coalesce(length(symbol) > 20, false) OR coalesce(length(severity) > 20, false)
         OR coalesce(length(status) > 20, false) OR coalesce(length(alert_type) > 50, false)
         OR coalesce(length(reviewed_by) > 100, false) OR coalesce(length(report_reference_id) > 100, false)
         THEN 'too_long'
    WHEN NOT regexp_full_match(alert_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
         THEN 'bad_uuid'
    WHEN status IS NOT NULL AND status NOT IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED', 'STR_FILED') THEN 'unknown_status'
  END AS violation
FROM aml_alerts
