WITH {{decoded}},
known AS (
  SELECT DISTINCT upper(symbol) AS symbol, trade_id
  FROM (SELECT symbol, trade_id FROM decoded UNION ALL SELECT symbol, trade_id FROM trade_archive)
  WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
),
steps AS (
  SELECT symbol, trade_id, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS before FROM known
)
SELECT symbol, before + 1 AS first_missing, trade_id - 1 AS last_missing, trade_id - before - 1 AS missing
FROM steps WHERE trade_id - before > 1
