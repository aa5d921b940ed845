WITH {{frames}},
w AS (SELECT DISTINCT upper(symbol) AS s FROM instruments WHERE watched)
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN outcome <> 'accepted' THEN outcome
            WHEN upper(tr->>'$.s') IN (SELECT s FROM w) THEN 'accepted' ELSE 'unwatched' END AS outcome,
       count(*) AS frames
FROM o GROUP BY 1, 2
