ranked_responses AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY
           CASE WHEN model = 'none' THEN 0 WHEN model = 'error' THEN 1 ELSE 2 END DESC,
           answer DESC NULLS LAST, model DESC NULLS LAST, input_tokens DESC NULLS LAST,
           output_tokens DESC NULLS LAST, error DESC NULLS LAST) AS rn
  FROM model_responses
),
chosen AS (SELECT * FROM ranked_responses WHERE rn = 1),
envelopes AS (
  SELECT q.question_id, q.question, q.symbol, q.asked_at,
         coalesce(c.model IS NOT NULL AND c.model NOT IN ('none', 'error'), false) AS context_used,
         CASE WHEN c.model IS NOT NULL AND c.model NOT IN ('none', 'error') THEN c.output_tokens END AS output_tokens
  FROM analyst_questions q LEFT JOIN chosen c USING (question_id)
),
analyst_events AS (
  SELECT question_id, 'AI_COMPLIANCE_QUERY' AS event_type, NULL::VARCHAR AS alert_id,
         'compliance-analyst' AS actor, 'Query: ' || substring(question, 1, 200) AS action,
         json_object('symbol', symbol, 'question', question)::VARCHAR AS metadata, asked_at AS created_at
  FROM envelopes
  UNION ALL
  SELECT question_id, 'AI_COMPLIANCE_RESPONSE', NULL::VARCHAR, 'assistant-model',
         'Response generated (' || coalesce(output_tokens, 0)::VARCHAR || ' tokens)',
         json_object('context_used', context_used)::VARCHAR, asked_at
  FROM envelopes
)
