WITH {{decoded}}, {{scored}}, {{latest}}
SELECT symbol, s.vwap AS vwap, s.zscore AS zscore, s.is_anomalous AS is_anomalous,
       epoch_ms(s.ms)::TIMESTAMPTZ AS updated_at
FROM latest
