SELECT id, account_id, amount, created_at, row_number() OVER newest_first AS rn
FROM account_transactions
WINDOW newest_first AS (PARTITION BY account_id ORDER BY created_at DESC NULLS FIRST, id DESC)
