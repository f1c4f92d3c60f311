-- The transaction count, volume and idle days that customers are segmented by.
SELECT customer_id, count(*), coalesce(sum(abs(amount)), 0),
       DATE '2026-03-31' - max(created_at)::DATE
FROM account_transactions
WHERE customer_id IS NOT NULL AND created_at < DATE '2026-03-31'
GROUP BY customer_id
