WITH {{decoded}}, {{scored}},
best AS (
  SELECT symbol, trade_id, max(abs(price_zscore)) AS z FROM scored
  WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY symbol, trade_id
),
limits AS (SELECT unnest([2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 6.0])::DOUBLE AS threshold),
reviewed AS (SELECT r.verdict, b.z FROM trade_reviews r LEFT JOIN best b ON b.symbol = r.symbol AND b.trade_id = r.trade_id),
judged AS (
  SELECT threshold, (SELECT count(*) FROM best WHERE z > threshold) AS flagged_trades,
    (SELECT count(*) FROM reviewed WHERE verdict = 'manipulated' AND z > threshold) AS manipulated_flagged,
    (SELECT count(*) FROM reviewed WHERE verdict = 'normal' AND z > threshold) AS normal_flagged,
    (SELECT count(*) FROM reviewed WHERE verdict = 'manipulated' AND (z > threshold) IS NOT TRUE) AS manipulated_missed
  FROM limits
)
SELECT *, manipulated_flagged / nullif(manipulated_flagged + normal_flagged, 0) AS precision,
       manipulated_flagged / nullif(manipulated_flagged + manipulated_missed, 0) AS recall
FROM judged
