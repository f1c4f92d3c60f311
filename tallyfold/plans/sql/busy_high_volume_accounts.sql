SELECT account_id, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total
FROM account_transactions
GROUP BY ALL
HAVING txn_count > 10 AND total > 50000
