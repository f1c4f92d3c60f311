SELECT id, account_id, created_at, amount,
       first_value(amount) OVER oldest_first AS first_amount,
       first_value(amount) OVER newest_first AS last_amount
FROM account_transactions
WINDOW oldest_first AS (PARTITION BY account_id ORDER BY created_at NULLS LAST, id),
       newest_first AS (PARTITION BY account_id ORDER BY created_at DESC NULLS FIRST, id DESC)
