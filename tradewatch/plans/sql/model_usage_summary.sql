SELECT q.asked_at::DATE AS ask_date, r.model, count(*) AS responses,
       coalesce(sum(r.input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(r.output_tokens), 0)::BIGINT AS output_tokens
FROM model_responses r JOIN analyst_questions q USING (question_id)
GROUP BY 1, 2
