-- The exact values behind the estimated spend percentiles.
SELECT sum(amount) AS total
FROM account_transactions
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY customer_id
ORDER BY total
