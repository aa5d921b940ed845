WITH {{decoded}}, {{scored}}
SELECT symbol, epoch_ms(ws)::TIMESTAMPTZ AS window_start, epoch_ms(ws + 30000)::TIMESTAMPTZ AS window_end,
       vwap, price_mean, price_stddev, volume_mean, volume_stddev, total_volume, trade_count
FROM stats
