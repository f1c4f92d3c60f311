SELECT date_trunc('hour', created_at) AS hour_start,
       count(*) FILTER (NOT too_late) AS txn_count,
       coalesce(sum(amount) FILTER (NOT too_late), 0)::DECIMAL(28, 2) AS total,
       count(*) FILTER (too_late) AS late_count
FROM (SELECT *, recorded_at > created_at + INTERVAL 7 DAYS AS too_late FROM account_transactions)
WHERE created_at IS NOT NULL
GROUP BY hour_start
