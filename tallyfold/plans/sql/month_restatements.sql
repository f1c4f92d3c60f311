-- The change is rounded in whole numbers, because DuckDB divides decimals as doubles.
WITH months AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month,
           coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS total_at_close,
           count(*) FILTER (late) AS late_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total,
           ((total - total_at_close) * 1000000)::HUGEINT AS rise,
           nullif((total_at_close * 100)::HUGEINT, 0) AS base
    FROM (SELECT *, recorded_at::DATE > last_day(created_at) AS late FROM account_transactions)
    WHERE created_at IS NOT NULL
    GROUP BY month
)
SELECT * EXCLUDE (rise, base),
       (sign(rise) * sign(base) * ((2 * abs(rise) + abs(base)) // (2 * abs(base))) * 0.01)
           ::DECIMAL(28, 2) AS change_pct
FROM months
