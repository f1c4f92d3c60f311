SELECT name, count(t.id) AS txn_count
FROM accounts a LEFT JOIN account_transactions t ON t.account_id = a.id
GROUP BY ALL
