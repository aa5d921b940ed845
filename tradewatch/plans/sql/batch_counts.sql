WITH {{decoded}},
pos AS (SELECT msg_offset, (row_number() OVER (ORDER BY msg_offset, topic_partition) - 1) // 1000 AS batch_id
        FROM trade_topic),
trades AS (
  SELECT d.*, p.batch_id, d.trade_time_ms - ((d.trade_time_ms % 30000) + 30000) % 30000 AS ws
  FROM decoded d JOIN pos p USING (msg_offset) WHERE d.trade_time_ms IS NOT NULL
),
stats AS (SELECT batch_id, symbol, ws, avg(price) AS pm, stddev_samp(price) AS psd
          FROM trades GROUP BY ALL),
z AS (SELECT t.batch_id, CASE WHEN s.psd > 0 THEN (t.price - s.pm) / s.psd ELSE 0.0 END AS pz
      FROM trades t LEFT JOIN stats s ON t.batch_id = s.batch_id AND t.symbol = s.symbol AND t.ws = s.ws)
SELECT batch_id::BIGINT AS batch_id, count(*) AS trades, count(*) AS signals,
       count(*) FILTER (WHERE abs(pz) > 3.0) AS anomalies
FROM z GROUP BY batch_id
