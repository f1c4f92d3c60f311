WITH yearly AS (
    SELECT year(created_at) AS year, customer_id, sum(amount) AS spend
    FROM account_transactions
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), tiled AS (
    SELECT *, ntile(4) OVER (PARTITION BY year ORDER BY spend, customer_id) AS quartile FROM yearly
), moves AS (
    SELECT coalesce(earlier.year, later.year - 1) AS from_year,
           coalesce(earlier.quartile, 0) AS from_quartile,
           coalesce(later.quartile, 0) AS to_quartile
    FROM tiled earlier
    FULL JOIN tiled later
      ON later.customer_id = earlier.customer_id AND later.year = earlier.year + 1
)
SELECT *, count(*) AS customer_count
FROM moves
WHERE from_year IN (SELECT year FROM yearly) AND from_year + 1 IN (SELECT year FROM yearly)
GROUP BY ALL
