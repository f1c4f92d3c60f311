SELECT company_id, c.name,
       coalesce(sum(if(type = 'credit', amount, 0)), 0)::DECIMAL(28, 2) AS total_credits,
       coalesce(sum(if(type = 'debit', amount, 0)), 0)::DECIMAL(28, 2) AS total_debits
FROM account_transactions t
JOIN accounts a ON a.id = t.account_id
JOIN companies c ON c.id = a.company_id
WHERE t.created_at >= TIMESTAMP '2026-03-31' - INTERVAL 30 DAYS
GROUP BY ALL
HAVING total_debits > 2 * total_credits
