WITH {{decoded}}, {{scored}},
stored AS (
  SELECT msg_offset, trade_id, symbol, epoch_ms(ws)::TIMESTAMPTZ AS window_start,
         epoch_ms(ws + 30000)::TIMESTAMPTZ AS window_end,
         vwap::VARCHAR::DECIMAL(20,8) AS vwap, price_zscore::VARCHAR::DECIMAL(10,4) AS price_zscore,
         volume_zscore::VARCHAR::DECIMAL(10,4) AS volume_zscore, trade_count::INTEGER AS trade_count,
         total_volume::VARCHAR::DECIMAL(20,8) AS total_volume, true AS is_anomalous,
         epoch_ms(ws + 30000)::TIMESTAMPTZ AS computed_at
  FROM flagged
  WHERE is_anomalous AND symbol IS NOT NULL AND vwap IS NOT NULL AND length(symbol) <= 20
    AND isfinite(vwap) AND isfinite(total_volume) AND isfinite(price_zscore) AND isfinite(volume_zscore)
    AND abs(price_zscore) < 999999.99995 AND abs(volume_zscore) < 999999.99995
),
r AS (SELECT *, row_number() OVER (ORDER BY computed_at DESC, trade_id DESC, msg_offset DESC) AS rank FROM stored)
SELECT rank::INTEGER AS rank, msg_offset, trade_id, symbol, window_start, window_end, vwap, price_zscore,
       volume_zscore, trade_count, total_volume, is_anomalous, computed_at
FROM r WHERE rank <= 50
