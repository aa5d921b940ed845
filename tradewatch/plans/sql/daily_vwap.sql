WITH {{decoded}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
              ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) ASC NULLS LAST, msg_offset) AS rn
  FROM decoded WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
),
d AS (
  SELECT *, price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(price) AS priced
  FROM ranked WHERE rn = 1 AND trade_time_ms IS NOT NULL
)
SELECT upper(symbol) AS symbol, epoch_ms(trade_time_ms)::DATE AS trade_date,
       sum(CASE WHEN priced THEN price * quantity END) / nullif(sum(CASE WHEN priced THEN quantity END), 0) AS vwap,
       sum(CASE WHEN priced THEN quantity END) AS total_volume, count(*) AS trade_count
FROM d GROUP BY 1, 2
