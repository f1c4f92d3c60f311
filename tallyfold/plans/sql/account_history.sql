FROM account_transactions
WHERE account_id = 'ABC' AND created_at > TIMESTAMP '2026-01-01'
