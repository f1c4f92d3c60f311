-- Which held-out invoices were in fact unpaid after 30 days.
SELECT i.id, coalesce(sum(p.amount), 0) < i.amount
FROM invoices i LEFT JOIN (SELECT DISTINCT * FROM payments) p
  ON p.invoice_id = i.id AND p.created_at <= i.created_at + INTERVAL 30 DAYS
WHERE i.amount > 0 AND status IS DISTINCT FROM 'cancelled'
  AND i.created_at::DATE BETWEEN '2025-10-01' AND '2026-02-28'
GROUP BY i.id, i.amount
