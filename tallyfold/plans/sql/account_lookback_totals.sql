SELECT account_id,
       sum(if(created_at >= DATE '2026-03-24', size, 0))::DECIMAL(28, 2) AS total_7_days,
       sum(if(created_at >= DATE '2026-03-01', size, 0))::DECIMAL(28, 2) AS total_30_days,
       sum(if(created_at >= DATE '2026-02-28', size, 0))::DECIMAL(28, 2) AS total_1_month,
       sum(if(created_at >= DATE '2025-03-31', size, 0))::DECIMAL(28, 2) AS total_1_year
FROM (SELECT *, coalesce(amount, 0) AS size FROM account_transactions)
GROUP BY ALL
