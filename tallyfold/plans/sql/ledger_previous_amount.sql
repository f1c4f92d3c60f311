SELECT id, created_at, amount,
       lag(amount, 1, 0) OVER in_time_order AS previous_amount,
       (amount::DECIMAL(19, 2) - previous_amount)::DECIMAL(19, 2) AS difference
FROM account_transactions
WINDOW in_time_order AS (ORDER BY created_at NULLS LAST, id)
