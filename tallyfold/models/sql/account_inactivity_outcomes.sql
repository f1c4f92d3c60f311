-- Which used accounts did go the 30 held-out days without a transaction.
SELECT account_id, max(created_at) < DATE '2026-03-01'
FROM account_transactions
WHERE account_id IN (SELECT id FROM accounts) AND created_at < DATE '2026-03-31'
GROUP BY account_id HAVING min(created_at) < DATE '2026-03-01'
