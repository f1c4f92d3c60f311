WITH charges AS (
    SELECT DISTINCT id, account_id, customer_id, amount, created_at FROM account_transactions
)
SELECT earlier.id AS earlier_id, later.id AS later_id, account_id, amount,
       epoch_us(later.created_at) - epoch_us(earlier.created_at) AS gap_microseconds
FROM charges earlier JOIN charges later USING (account_id, customer_id, amount)
WHERE later.created_at BETWEEN earlier.created_at AND earlier.created_at + INTERVAL 24 HOURS
  AND (earlier.created_at < later.created_at OR earlier.id < later.id)
