party_trades AS (
  SELECT k.*, b.party_id AS buyer, s.party_id AS seller, isfinite(price) AND isfinite(quantity) AS finite
  FROM kept k
  LEFT JOIN order_accounts ob ON ob.order_id = buyer_order_id LEFT JOIN members b ON b.account_id = ob.account_id
  LEFT JOIN order_accounts os ON os.order_id = seller_order_id LEFT JOIN members s ON s.account_id = os.account_id
  WHERE trade_time_ms IS NOT NULL
),
sides AS (
  SELECT buyer AS party_id, seller AS other, true AS bought, * FROM party_trades WHERE buyer IS NOT NULL
  UNION ALL
  SELECT seller AS party_id, buyer AS other, false AS bought, * FROM party_trades
  WHERE seller IS NOT NULL AND seller IS DISTINCT FROM buyer
)
