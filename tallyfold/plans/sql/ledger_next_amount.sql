SELECT id, created_at, amount, lead(amount) OVER in_time_order AS next_amount
FROM account_transactions
WINDOW in_time_order AS (ORDER BY created_at NULLS LAST, id)
