WITH RECURSIVE {{parties}}, {{decoded}}, {{kept}}, {{sides}},
valued AS (
  SELECT party_id, quote_asset, trade_time_ms AS ms, price * quantity AS value
  FROM sides x JOIN instruments i ON i.symbol = upper(x.symbol) WHERE finite
),
totals AS (
  SELECT *, sum(value) OVER (PARTITION BY party_id, quote_asset ORDER BY ms RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS total
  FROM valued
)
SELECT party_id, quote_asset, min(ms) FILTER (total >= 10000) AS first_reached_ms, max(total) AS peak_value,
       max(value) AS largest_trade, max(value) < 10000 AS split
FROM totals GROUP BY party_id, quote_asset HAVING max(total) >= 10000
