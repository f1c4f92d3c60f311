SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS total_spend
FROM account_transactions
GROUP BY ALL
