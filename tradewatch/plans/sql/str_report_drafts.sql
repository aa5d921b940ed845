WITH RECURSIVE {{parties}}, {{decoded}}, {{scored}}, {{kept}}, {{sides}},
valued AS (
  SELECT party_id, quote_asset, trade_time_ms AS ms, x.symbol, trade_id, price * quantity AS value
  FROM sides x JOIN instruments i ON i.symbol = upper(x.symbol) WHERE finite
),
totals AS (
  SELECT *, sum(value) OVER (PARTITION BY party_id, quote_asset ORDER BY ms RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS total
  FROM valued
),
reached AS (
  SELECT *, max(total) OVER (PARTITION BY party_id, quote_asset ORDER BY ms RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING) >= 10000 AS large
  FROM totals
),
judged AS (
  SELECT x.party_id, x.symbol, x.trade_id, 'STR-' || x.party_id AS report_reference_id,
         list_filter([CASE WHEN f.severity = 'CRITICAL' THEN 'CRITICAL_PRICE' END, CASE WHEN r.large THEN 'THRESHOLD' END,
                      CASE WHEN buyer = seller THEN 'WASH_TRADING' END], lambda reason: reason IS NOT NULL) AS reasons,
         buyer IS NOT DISTINCT FROM x.party_id AS bought, seller IS NOT DISTINCT FROM x.party_id AS sold,
         CASE WHEN finite THEN x.price * x.quantity END AS value, x.trade_time_ms
  FROM sides x LEFT JOIN flagged f ON f.msg_offset = x.msg_offset
  LEFT JOIN reached r ON r.party_id = x.party_id AND r.symbol = x.symbol AND r.trade_id = x.trade_id
)
SELECT * FROM judged WHERE len(reasons) > 0
