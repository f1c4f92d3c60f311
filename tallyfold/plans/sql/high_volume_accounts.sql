SELECT account_id, sum(amount)::DECIMAL(28, 2) AS total, count(*) AS txn_count
FROM account_transactions
GROUP BY ALL
HAVING total > 10000
