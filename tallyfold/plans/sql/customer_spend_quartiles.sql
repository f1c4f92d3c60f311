SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS total_spend,
       ntile(4) OVER (ORDER BY sum(amount) NULLS LAST, customer_id NULLS LAST) AS quartile
FROM account_transactions
GROUP BY customer_id
