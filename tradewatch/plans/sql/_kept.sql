ranked AS (
  SELECT d.*, (s.j->>'$.buyer_order_id')::BIGINT AS buyer_order_id, (s.j->>'$.seller_order_id')::BIGINT AS seller_order_id,
         row_number() OVER (PARTITION BY symbol, trade_id
           ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) ASC NULLS LAST, d.msg_offset) AS rn
  FROM decoded d JOIN src s ON s.msg_offset = d.msg_offset WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
),
kept AS (SELECT * FROM ranked WHERE rn = 1)
