-- except: ingested_at
WITH {{frames}},
w AS (SELECT DISTINCT upper(symbol) AS s FROM instruments WHERE watched),
a AS (SELECT * FROM o WHERE outcome = 'accepted' AND upper(tr->>'$.s') IN (SELECT s FROM w))
SELECT frame_id, 'trade' AS event_type, tr->>'$.s' AS symbol, (tr->>'$.t')::BIGINT AS trade_id,
       (tr->>'$.p')::DOUBLE AS price, (tr->>'$.q')::DOUBLE AS quantity,
       (tr->>'$.p')::DOUBLE * (tr->>'$.q')::DOUBLE AS notional_value,
       TRY_CAST(tr->>'$.b' AS BIGINT) AS buyer_order_id, TRY_CAST(tr->>'$.a' AS BIGINT) AS seller_order_id,
       (tr->>'$.T')::BIGINT AS trade_time_ms,
       strftime(epoch_ms((tr->>'$.T')::BIGINT), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN (tr->>'$.T')::BIGINT % 1000 = 0 THEN ''
                 ELSE '.' || lpad((((tr->>'$.T')::BIGINT % 1000) * 1000)::VARCHAR, 6, '0') END
         || '+00:00' AS trade_time_iso,
       (tr->>'$.m')::BOOLEAN AS is_buyer_maker
FROM a
