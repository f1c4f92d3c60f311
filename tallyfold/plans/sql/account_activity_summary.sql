SELECT account_id, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM account_transactions
GROUP BY ALL
