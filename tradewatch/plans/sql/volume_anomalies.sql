WITH {{decoded}}, {{scored}}
SELECT msg_offset, symbol, trade_id, quantity, volume_zscore, window_start
FROM flagged WHERE isnan(volume_zscore) OR abs(volume_zscore) > 3.0
