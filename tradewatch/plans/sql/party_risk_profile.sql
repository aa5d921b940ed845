WITH RECURSIVE {{parties}}, {{decoded}}, {{scored}}, {{kept}}, {{sides}}
SELECT party_id, count(*) AS trades, count(DISTINCT upper(x.symbol)) AS symbols,
       sum(x.price * x.quantity) FILTER (finite) AS notional,
       count(DISTINCT other) FILTER (other <> party_id) AS counterparties,
       count(*) FILTER (is_anomalous) AS anomalous_trades, count(*) FILTER (severity = 'CRITICAL') AS critical_trades,
       count(*) FILTER (buyer = seller) AS wash_trades,
       min(x.trade_time_ms) AS first_trade_ms, max(x.trade_time_ms) AS last_trade_ms
FROM sides x LEFT JOIN flagged f ON f.msg_offset = x.msg_offset GROUP BY party_id
