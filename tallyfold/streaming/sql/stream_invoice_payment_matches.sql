SELECT DISTINCT p.id AS payment_id, invoice_id, user_id, p.amount,
       i.created_at AS invoiced_at, p.created_at AS paid_at
FROM payments p JOIN invoices i ON i.id = p.invoice_id
WHERE p.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 30 DAYS
