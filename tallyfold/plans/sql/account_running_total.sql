SELECT id, account_id, created_at, amount,
       (sum(amount) OVER so_far)::DECIMAL(28, 2) AS running_total
FROM account_transactions
WINDOW so_far AS (
    PARTITION BY account_id ORDER BY created_at NULLS LAST, id ROWS UNBOUNDED PRECEDING
)
