latest AS (
  SELECT upper(symbol) AS symbol,
         arg_max({'vwap': vwap, 'zscore': price_zscore, 'is_anomalous': is_anomalous, 'ms': trade_time_ms},
                 {'ms': trade_time_ms, 'tid': coalesce(trade_id, -9223372036854775807), 'o': msg_offset}) AS s
  FROM flagged
  WHERE symbol IS NOT NULL AND trade_time_ms <= (SELECT max(trade_time_ms) FROM decoded)
  GROUP BY 1
),
live AS (
  SELECT symbol, s.vwap AS vwap, s.zscore AS zscore, s.is_anomalous AS is_anomalous,
         epoch_ms(s.ms)::TIMESTAMPTZ AS updated_at
  FROM latest
  WHERE s.ms > (SELECT max(trade_time_ms) FROM decoded) - 300000
)
