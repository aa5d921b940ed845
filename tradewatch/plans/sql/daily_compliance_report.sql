WITH a AS (
  SELECT created_at::DATE AS d, count(*) AS alerts, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
         count(*) FILTER (WHERE fintrac_reportable) AS reportable,
         count(*) FILTER (WHERE status = 'STR_FILED') AS str_filed
  FROM aml_alerts GROUP BY 1
), b AS (
  SELECT created_at::DATE AS d, count(*) AS audit_events,
         count(*) FILTER (WHERE event_type = 'ALERT_QUERY') AS alert_queries,
         count(*) FILTER (WHERE event_type = 'AI_COMPLIANCE_QUERY') AS ai_queries,
         count(*) FILTER (WHERE event_type = 'AI_COMPLIANCE_RESPONSE') AS ai_responses
  FROM audit_log GROUP BY 1
)
SELECT coalesce(a.d, b.d) AS report_date, coalesce(alerts, 0) AS alerts, coalesce(critical, 0) AS critical,
       coalesce(reportable, 0) AS reportable, coalesce(str_filed, 0) AS str_filed,
       coalesce(audit_events, 0) AS audit_events, coalesce(alert_queries, 0) AS alert_queries,
       coalesce(ai_queries, 0) AS ai_queries, coalesce(ai_responses, 0) AS ai_responses
FROM a FULL OUTER JOIN b ON a.d = b.d
