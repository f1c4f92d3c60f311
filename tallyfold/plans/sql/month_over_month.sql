-- The change is rounded in whole numbers, because DuckDB divides decimals as doubles.
WITH months AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month, sum(amount)::DECIMAL(28, 2) AS total
    FROM account_transactions
    GROUP BY ALL
), steps AS (
    SELECT *, lag(total) OVER (ORDER BY month NULLS LAST) AS previous_total,
           ((total - previous_total) * 1000000)::HUGEINT AS rise,
           nullif((previous_total * 100)::HUGEINT, 0) AS base
    FROM months
)
SELECT month, total, previous_total,
       (sign(rise) * sign(base) * ((2 * abs(rise) + abs(base)) // (2 * abs(base))) * 0.01)
           ::DECIMAL(28, 2) AS change_pct
FROM steps
ORDER BY month NULLS LAST
