WITH {{envelopes}},
base AS (SELECT coalesce(max(id), 0) + 1 AS first_id FROM audit_log),
mins AS (SELECT (SELECT coalesce(min(request_id), 0) FROM alert_requests) AS min_request,
                (SELECT coalesce(min(question_id), 0) FROM analyst_questions) AS min_question),
alert_events AS (
  SELECT request_id, 'ALERT_QUERY' AS event_type, NULL::VARCHAR AS alert_id, 'api' AS actor,
         'Queried alerts status=' || coalesce(status, 'None') || ' limit=' || coalesce(row_limit, 50)::VARCHAR AS action,
         NULL::VARCHAR AS metadata, requested_at AS created_at
  FROM alert_requests WHERE row_limit IS NULL OR row_limit <= 200
),
new_rows AS (
  SELECT (SELECT first_id FROM base) + 1 + 3 * (request_id - (SELECT min_request FROM mins)) AS id,
         event_type, alert_id, actor, action, metadata, created_at
  FROM alert_events
  UNION ALL
  SELECT (SELECT first_id FROM base) + CASE WHEN event_type = 'AI_COMPLIANCE_QUERY' THEN 2 ELSE 3 END
           + 3 * (question_id - (SELECT min_question FROM mins)),
         event_type, alert_id, actor, action,
         CASE WHEN metadata IS NULL OR regexp_full_match(metadata, '\s*\{\s*\}\s*') THEN NULL ELSE metadata END,
         created_at
  FROM analyst_events
)
SELECT id, event_type, alert_id, actor, action, metadata, created_at FROM audit_log
UNION ALL
SELECT id::BIGINT, event_type, alert_id, actor, action, metadata, created_at FROM new_rows
