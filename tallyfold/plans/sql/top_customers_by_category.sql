SELECT category, customer_id, sum(amount)::DECIMAL(28, 2) AS total
FROM account_transactions JOIN customers ON customers.id = account_id
GROUP BY category, customer_id
QUALIFY dense_rank() OVER (PARTITION BY category ORDER BY total DESC NULLS FIRST) <= 3
