-- except: computed_at
WITH {{decoded}}, {{scored}}
SELECT msg_offset, symbol, trade_id, price, quantity, notional_value, vwap, price_zscore, volume_zscore,
       is_anomalous, severity, alert_type, window_start, window_end, trade_time_iso
FROM flagged
