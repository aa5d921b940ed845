WITH {{decoded}}
SELECT symbol, trade_id, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_value) AS distinct_values
FROM decoded WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id HAVING count(*) >= 2
