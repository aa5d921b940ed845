WITH RECURSIVE {{parties}}, {{decoded}}, {{kept}}, {{sides}},
hours AS (
  SELECT party_id, quote_asset, CAST(floor(trade_time_ms / 3600000) AS BIGINT) AS epoch_hour, count(*) AS trades, sum(price * quantity) AS value
  FROM sides x JOIN instruments i ON i.symbol = upper(x.symbol) WHERE finite GROUP BY ALL
),
compared AS (
  SELECT h.party_id, h.quote_asset, h.epoch_hour, h.trades, h.value, count(e.value) AS earlier_hours, avg(e.value) AS usual_value,
         coalesce(stddev_samp(e.value), 0) AS spread
  FROM hours h LEFT JOIN hours e ON e.party_id = h.party_id AND e.quote_asset = h.quote_asset AND e.epoch_hour < h.epoch_hour
  GROUP BY ALL
)
SELECT party_id, quote_asset, epoch_hour, trades, value, earlier_hours, usual_value,
       CASE WHEN spread > 1e-9 * abs(usual_value) THEN (value - usual_value) / spread ELSE 0.0 END AS value_zscore,
       abs(value_zscore) > 3.0 AS is_unusual
FROM compared
