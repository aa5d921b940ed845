WITH RECURSIVE {{parties}}, {{decoded}}, {{kept}}
SELECT symbol, trade_id, msg_offset, b.party_id, ob.account_id AS buyer_account, os.account_id AS seller_account,
       CASE WHEN buyer_order_id = seller_order_id THEN 'same_order' WHEN ob.account_id = os.account_id THEN 'same_account'
            ELSE 'shared_wallets' END AS relation, price, quantity, trade_time_ms
FROM kept k
LEFT JOIN order_accounts ob ON ob.order_id = buyer_order_id LEFT JOIN members b ON b.account_id = ob.account_id
LEFT JOIN order_accounts os ON os.order_id = seller_order_id LEFT JOIN members s ON s.account_id = os.account_id
WHERE buyer_order_id = seller_order_id OR b.party_id = s.party_id
