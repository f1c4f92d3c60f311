-- The flat forecast to beat: each industry's mean daily count in the 28 days before the cutoff.
SELECT industry, count(*) / 28 AS daily_mean
FROM account_transactions t
JOIN accounts a ON a.id = account_id
JOIN companies c ON c.id = company_id
WHERE t.created_at::DATE BETWEEN '2026-02-01' AND '2026-02-28'
GROUP BY industry
