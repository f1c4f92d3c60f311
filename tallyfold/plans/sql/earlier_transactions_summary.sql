SELECT DISTINCT id, amount,
       count(*) OVER earlier AS earlier_count,
       (sum(amount) OVER earlier)::DECIMAL(28, 2) AS earlier_total,
       min(amount) OVER earlier AS earlier_min,
       max(amount) OVER earlier AS earlier_max
FROM account_transactions
WHERE account_id IS NOT NULL AND created_at IS NOT NULL
WINDOW earlier AS (
    PARTITION BY account_id ORDER BY epoch_us(created_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY earlier_count > 0
