WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY
           CASE WHEN model = 'none' THEN 0 WHEN model = 'error' THEN 1 ELSE 2 END DESC,
           answer DESC NULLS LAST, model DESC NULLS LAST, input_tokens DESC NULLS LAST,
           output_tokens DESC NULLS LAST, error DESC NULLS LAST) AS rn
  FROM model_responses
), c AS (SELECT * FROM r WHERE rn = 1)
SELECT q.question_id, q.question, q.symbol,
       CASE WHEN c.model IS NOT NULL AND c.model NOT IN ('none', 'error') THEN c.answer
            WHEN c.model = 'error' THEN 'Model API error: ' || coalesce(c.error, 'None')
            ELSE 'Model access is not configured.' END AS answer,
       coalesce(c.model IS NOT NULL AND c.model NOT IN ('none', 'error'), false) AS context_used,
       CASE WHEN c.model IS NOT NULL AND c.model <> 'none' THEN c.model ELSE 'none' END AS model,
       CASE WHEN c.model IS NOT NULL AND c.model NOT IN ('none', 'error') THEN c.input_tokens END AS input_tokens,
       CASE WHEN c.model IS NOT NULL AND c.model NOT IN ('none', 'error') THEN c.output_tokens END AS output_tokens
FROM analyst_questions q LEFT JOIN c USING (question_id)
