WITH issued AS (
    FROM invoices WHERE created_at IS NOT NULL AND coalesce(status, '') NOT IN ('cancelled', 'draft')
), entries AS (
    SELECT created_at, amount AS billed, 0 AS received FROM issued
    UNION ALL
    SELECT created_at, 0, amount
    FROM (SELECT DISTINCT * FROM payments)
    WHERE created_at IS NOT NULL AND invoice_id IN (SELECT id FROM issued)
), months AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month,
           coalesce(sum(billed), 0)::DECIMAL(28, 2) AS invoiced,
           coalesce(sum(received), 0)::DECIMAL(28, 2) AS paid
    FROM entries
    GROUP BY ALL
)
SELECT month,
       coalesce(sum(invoiced - paid) OVER earlier, 0)::DECIMAL(28, 2) AS opening_owed,
       invoiced, paid, (opening_owed + invoiced - paid)::DECIMAL(28, 2) AS closing_owed
FROM months
WINDOW earlier AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
