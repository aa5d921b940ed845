-- except: id, computed_at
WITH {{decoded}}, {{scored}}
SELECT symbol, epoch_ms(ws)::TIMESTAMPTZ AS window_start, epoch_ms(ws + 30000)::TIMESTAMPTZ AS window_end,
       vwap::VARCHAR::DECIMAL(20,8) AS vwap, price_zscore::VARCHAR::DECIMAL(10,4) AS price_zscore,
       volume_zscore::VARCHAR::DECIMAL(10,4) AS volume_zscore, trade_count::INTEGER AS trade_count,
       total_volume::VARCHAR::DECIMAL(20,8) AS total_volume, NULL::DECIMAL(10,6) AS anomaly_score,
       true AS is_anomalous
FROM flagged
WHERE is_anomalous AND symbol IS NOT NULL AND vwap IS NOT NULL AND length(symbol) <= 20
  AND isfinite(vwap) AND isfinite(total_volume) AND isfinite(price_zscore) AND isfinite(volume_zscore)
  AND abs(price_zscore) < 999999.99995 AND abs(volume_zscore) < 999999.99995
