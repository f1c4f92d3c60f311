-- The exact values behind the estimated numbers of active accounts.
SELECT created_at::DATE AS day, list(DISTINCT account_id) AS account_ids
FROM account_transactions
WHERE account_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
