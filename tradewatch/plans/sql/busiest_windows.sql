WITH {{decoded}}, {{scored}},
r AS (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_count DESC, total_volume DESC NULLS LAST, ws) AS rank,
         epoch_ms(ws)::TIMESTAMPTZ AS window_start, trade_count, total_volume, vwap
  FROM stats WHERE symbol IS NOT NULL
)
SELECT symbol, rank::INTEGER AS rank, window_start, trade_count, total_volume, vwap FROM r WHERE rank <= 10
