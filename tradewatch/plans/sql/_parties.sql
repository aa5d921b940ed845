linked AS (
  SELECT DISTINCT x.account_id AS a, y.account_id AS b
  FROM account_wallets x JOIN account_wallets y ON x.wallet = y.wallet
  WHERE x.wallet <> '' AND x.account_id IS NOT NULL AND y.account_id IS NOT NULL
),
reach AS (
  SELECT a, b FROM linked
  UNION
  SELECT r.a, l.b FROM reach r JOIN linked l ON r.b = l.a
),
members AS (
  SELECT account_id, coalesce(min(b), account_id) AS party_id
  FROM (SELECT account_id FROM account_wallets UNION SELECT account_id FROM order_accounts) u
  LEFT JOIN reach ON a = account_id WHERE account_id IS NOT NULL GROUP BY account_id
)
