-- The transactions that get a score.
SELECT DISTINCT id, account_id, amount, created_at FROM account_transactions
