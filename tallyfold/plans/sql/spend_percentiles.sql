SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS total_spend,
       percent_rank() OVER (ORDER BY sum(amount) NULLS LAST) AS percent_rank,
       ntile(100) OVER (ORDER BY sum(amount) NULLS LAST, customer_id NULLS LAST) AS percentile
FROM account_transactions
GROUP BY customer_id
