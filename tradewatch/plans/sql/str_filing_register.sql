SELECT id, alert_id, symbol, severity, notional_at_alert, status, report_reference_id, created_at,
       coalesce(status = 'STR_FILED', false)
         AND (report_reference_id IS NULL OR regexp_full_match(report_reference_id, '\s*')) AS missing_reference,
       coalesce(fintrac_reportable, false) AND NOT coalesce(status = 'STR_FILED', false) AS unfiled_reportable
FROM aml_alerts
WHERE coalesce(fintrac_reportable, false) OR coalesce(status = 'STR_FILED', false)
