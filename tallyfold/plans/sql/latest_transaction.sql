SELECT account_id, amount, created_at, type
FROM account_transactions
WINDOW newest_first AS (PARTITION BY account_id ORDER BY created_at DESC NULLS FIRST, id DESC)
QUALIFY row_number() OVER newest_first = 1
