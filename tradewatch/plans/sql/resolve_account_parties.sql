WITH RECURSIVE {{parties}}
SELECT account_id, party_id, count(*) OVER (PARTITION BY party_id) AS party_accounts,
       (SELECT count(DISTINCT wallet) FROM account_wallets w JOIN members x ON x.account_id = w.account_id
        WHERE wallet <> '' AND x.party_id = m.party_id) AS party_wallets
FROM members m
