-- The change is rounded in whole numbers, because DuckDB divides decimals as doubles.
WITH months AS (
    SELECT industry, date_trunc('month', t.created_at)::TIMESTAMP AS month,
           sum(amount)::DECIMAL(28, 2) AS total
    FROM account_transactions t
    JOIN accounts a ON a.id = t.account_id
    JOIN companies c ON c.id = a.company_id
    WHERE t.created_at IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(total) OVER (PARTITION BY industry ORDER BY month) AS previous_total,
           ((total - previous_total) * 1000000)::HUGEINT AS rise,
           nullif((previous_total * 100)::HUGEINT, 0) AS base
    FROM months
)
SELECT industry, month, total, previous_total,
       (sign(rise) * sign(base) * ((2 * abs(rise) + abs(base)) // (2 * abs(base))) * 0.01)
           ::DECIMAL(28, 2) AS change_pct
FROM steps
