WITH {{decoded}}, {{scored}}, {{latest}}
SELECT symbol, vwap, zscore, is_anomalous, updated_at FROM live
