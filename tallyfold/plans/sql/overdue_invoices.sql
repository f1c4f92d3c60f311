SELECT name, email, overdue.* EXCLUDE (user_id)
FROM app_users JOIN (
    SELECT user_id, count(*) AS pending_count, sum(amount)::DECIMAL(28, 2) AS pending_total,
           min(created_at) AS oldest_pending_at
    FROM invoices
    WHERE status = 'pending' AND created_at < TIMESTAMP '2026-03-31' - INTERVAL 30 DAYS
    GROUP BY ALL
) overdue ON user_id = id
ORDER BY pending_total DESC NULLS FIRST
