WITH progress AS (
    SELECT *,
           sum(coalesce(amount, 0)) OVER (PARTITION BY invoice_id ORDER BY created_at NULLS LAST)
               AS paid_so_far
    FROM (SELECT DISTINCT * FROM payments)
)
SELECT i.id AS invoice_id, count(p.id) AS payment_count,
       coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS paid_total,
       (i.amount - paid_total)::DECIMAL(28, 2) AS outstanding,
       min(p.created_at) FILTER (paid_so_far >= i.amount) AS covered_at,
       coalesce(status = 'paid' AND outstanding > 0 OR status = 'pending' AND outstanding <= 0,
                false) AS status_conflict
FROM invoices i LEFT JOIN progress p ON p.invoice_id = i.id
GROUP BY i.id, i.amount, status
