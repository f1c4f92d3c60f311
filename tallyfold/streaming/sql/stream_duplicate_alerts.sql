SELECT account_id, amount, created_at::DATE AS day, count(*) AS repeats,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM account_transactions
GROUP BY ALL
HAVING repeats > 1
