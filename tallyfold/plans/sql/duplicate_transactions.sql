SELECT account_id, amount, created_at::DATE AS day, count(*) AS repeats
FROM account_transactions
GROUP BY ALL
HAVING repeats > 1
ORDER BY repeats DESC
