-- Each industry's true number of transactions on the 30 held-out days.
WITH uses AS (
    SELECT industry, t.id, t.created_at::DATE AS day
    FROM account_transactions t
    JOIN accounts a ON a.id = account_id JOIN companies c ON c.id = company_id
), days AS (
    SELECT industry, DATE '2026-03-01' + unnest(range(30))::INT AS day
    FROM uses WHERE uses.day < '2026-03-01' AND industry IS NOT NULL GROUP BY industry
)
SELECT industry, day, count(id) FROM days LEFT JOIN uses USING (industry, day) GROUP BY ALL
