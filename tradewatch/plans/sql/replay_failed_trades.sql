WITH {{decoded}},
failed AS (
  SELECT t.topic_partition, t.msg_offset, upper(t.msg_key) AS symbol,
         TRY_CAST(nullif(trim(regexp_extract(t.msg_value, '"trade_id":([^,]*),', 1)), '') AS BIGINT) AS trade_id
  FROM trade_topic t JOIN src s ON s.msg_offset = t.msg_offset WHERE s.j IS NULL
),
archived AS (
  SELECT upper(symbol) AS symbol, trade_id, arg_min(price, id) AS price, arg_min(quantity, id) AS quantity, arg_min(trade_time_ms, id) AS trade_time_ms
  FROM trade_archive GROUP BY ALL
),
judged AS (
  SELECT f.*, CASE WHEN f.trade_id IS NULL THEN 'UNKNOWN'
         WHEN EXISTS (SELECT 1 FROM decoded d WHERE upper(d.symbol) = f.symbol AND d.trade_id = f.trade_id) THEN 'DELIVERED'
         WHEN a.symbol IS NOT NULL THEN 'REPLAYED' ELSE 'REFETCH' END AS outcome, a.price, a.quantity, a.trade_time_ms
  FROM failed f LEFT JOIN archived a ON a.symbol = f.symbol AND a.trade_id = f.trade_id
)
SELECT topic_partition, msg_offset, symbol, trade_id, outcome, CASE WHEN outcome = 'REPLAYED' THEN price END AS price,
       CASE WHEN outcome = 'REPLAYED' THEN quantity END AS quantity, CASE WHEN outcome = 'REPLAYED' THEN trade_time_ms END AS trade_time_ms
FROM judged
