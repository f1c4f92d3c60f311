SELECT id,
       date_trunc('hour', created_at)::TIMESTAMP AS hour_start,
       date_trunc('day', created_at)::TIMESTAMP AS day_start,
       date_trunc('month', created_at)::TIMESTAMP AS month_start,
       date_trunc('year', created_at)::TIMESTAMP AS year_start,
       created_at::DATE AS created_date, year(created_at) AS year, month(created_at) AS month,
       dayofweek(created_at) AS day_of_week, hour(created_at) AS hour
FROM account_transactions
