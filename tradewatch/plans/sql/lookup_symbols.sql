WITH {{decoded}}, {{scored}},
q AS (SELECT question_id, upper(symbol) AS symbol, asked_at FROM analyst_questions WHERE symbol IS NOT NULL),
cand AS (
  SELECT q.question_id,
         arg_max({'vwap': f.vwap, 'zscore': f.price_zscore, 'ms': f.trade_time_ms},
                 {'ms': f.trade_time_ms, 'tid': coalesce(f.trade_id, -9223372036854775807), 'o': f.msg_offset}) AS s
  FROM q JOIN flagged f ON upper(f.symbol) = q.symbol AND f.trade_time_ms * 1000 <= epoch_us(q.asked_at)
  GROUP BY q.question_id
)
SELECT q.question_id, q.symbol,
       CASE WHEN c.s.ms * 1000 > epoch_us(q.asked_at) - 300000000 THEN c.s.vwap END AS vwap,
       CASE WHEN c.s.ms * 1000 > epoch_us(q.asked_at) - 300000000 THEN c.s.zscore END AS zscore,
       'latest_state' AS source
FROM q LEFT JOIN cand c USING (question_id)
