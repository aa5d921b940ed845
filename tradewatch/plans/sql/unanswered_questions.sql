WITH f AS (
  SELECT question_id, count(*) FILTER (WHERE model NOT IN ('none', 'error')) AS answered,
         count(*) FILTER (WHERE model = 'error') AS errors
  FROM model_responses GROUP BY question_id
)
SELECT q.question_id, q.asked_at,
       CASE WHEN f.question_id IS NULL THEN 'no_response' WHEN f.errors > 0 THEN 'error' ELSE 'not_configured' END AS outcome
FROM analyst_questions q LEFT JOIN f USING (question_id)
WHERE coalesce(f.answered, 0) = 0
