-- The mean is rounded in whole millionths, because DuckDB divides decimals as doubles.
WITH frames AS (
    SELECT id, created_at, amount,
           (sum(amount) OVER last_three * 1000000)::HUGEINT AS millionths,
           nullif(count(amount) OVER last_three, 0) AS present
    FROM account_transactions
    WINDOW last_three AS (ORDER BY created_at NULLS LAST, id ROWS 2 PRECEDING)
)
SELECT id, created_at, amount,
       (sign(millionths) * ((2 * abs(millionths) + present) // (2 * present)) * 0.000001)
           ::DECIMAL(22, 6) AS moving_avg
FROM frames
