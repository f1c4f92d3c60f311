-- The exact values behind the estimated monthly quantiles.
SELECT date_trunc('month', created_at)::TIMESTAMP AS month, type,
       list(amount ORDER BY amount) AS amounts
FROM account_transactions
WHERE type IN ('credit', 'debit') AND amount IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
