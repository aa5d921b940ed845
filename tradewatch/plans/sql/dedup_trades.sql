WITH {{decoded}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
              ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) ASC NULLS LAST, msg_offset) AS rn,
         count(*) OVER (PARTITION BY symbol, trade_id) AS copies
  FROM decoded WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
)
SELECT symbol, trade_id, msg_offset, price, quantity, notional_value, is_buyer_maker, trade_time_ms,
       trade_time_iso, ingested_at, copies
FROM ranked WHERE rn = 1
