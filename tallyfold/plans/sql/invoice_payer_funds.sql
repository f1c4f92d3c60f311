WITH movements AS (
    SELECT a.user_id, t.created_at, if(t.type = 'credit', t.amount, -t.amount) AS movement
    FROM (SELECT DISTINCT * FROM account_transactions) t JOIN accounts a ON t.account_id = a.id
), funds AS (
    SELECT i.id AS invoice_id, i.user_id, i.amount, i.status,
           coalesce(sum(movement) FILTER (m.created_at <= i.created_at), 0)::DECIMAL(28, 2)
               AS funds_at_issue,
           if(i.created_at + INTERVAL 30 DAYS > TIMESTAMP '2026-03-31', NULL,
              coalesce(sum(movement) FILTER (m.created_at <= i.created_at + INTERVAL 30 DAYS), 0)
           )::DECIMAL(28, 2) AS funds_at_due
    FROM invoices i LEFT JOIN movements m ON m.user_id = i.user_id
    WHERE i.user_id IS NOT NULL AND i.created_at IS NOT NULL
    GROUP BY i.id, i.user_id, i.amount, i.status, i.created_at
)
SELECT *, funds_at_due >= amount AS could_pay FROM funds
