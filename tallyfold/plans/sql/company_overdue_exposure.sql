WITH overdrawn AS (
    SELECT company_id, count(*) AS negative_accounts
    FROM accounts
    WHERE balance < 0 AND company_id IN (SELECT id FROM companies)
    GROUP BY ALL
), overdue AS (
    SELECT DISTINCT company_id, user_id, i.id, amount
    FROM invoices i JOIN accounts USING (user_id)
    WHERE i.status = 'pending' AND i.created_at < TIMESTAMP '2026-03-31' - INTERVAL 30 DAYS
      AND user_id IN (SELECT id FROM app_users)
)
SELECT company_id, negative_accounts, count(DISTINCT user_id) AS overdue_users,
       count(id) AS overdue_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS overdue_total
FROM overdrawn LEFT JOIN overdue USING (company_id)
GROUP BY ALL
