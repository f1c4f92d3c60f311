SELECT id, account_id, created_at, amount,
       lag(amount) OVER in_time_order AS previous_amount,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER in_time_order) AS gap_microseconds
FROM account_transactions
WHERE account_id IS NOT NULL
WINDOW in_time_order AS (PARTITION BY account_id ORDER BY created_at NULLS LAST, id)
UNION ALL
SELECT id, account_id, created_at, amount, NULL, NULL
FROM account_transactions
WHERE account_id IS NULL
