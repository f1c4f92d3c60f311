WITH days AS (
    SELECT account_id, created_at::DATE AS day,
           sum(if(type = 'credit', amount, -amount)) AS movement
    FROM account_transactions
    WHERE account_id IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), balances AS (
    SELECT *, sum(movement) OVER (PARTITION BY account_id ORDER BY day) AS balance FROM days
), recoveries AS (
    SELECT *,
           min(if(balance >= 0, day, NULL)) OVER (PARTITION BY account_id ORDER BY day DESC)
               AS recovered_day
    FROM balances
)
SELECT account_id, min(day) AS start_day, recovered_day,
       min(balance)::DECIMAL(28, 2) AS lowest_balance
FROM recoveries
WHERE balance < 0
GROUP BY ALL
