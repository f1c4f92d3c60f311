SELECT DISTINCT company_id, t.created_at::DATE AS day,
       coalesce(sum(if(type = 'credit', amount, 0)) OVER recent, 0)::DECIMAL(28, 2) AS credits,
       coalesce(sum(if(type = 'debit', amount, 0)) OVER recent, 0)::DECIMAL(28, 2) AS debits,
       debits > 2 * credits AS high_debits
FROM account_transactions t
JOIN accounts a ON a.id = t.account_id
JOIN companies c ON c.id = a.company_id
WHERE t.created_at IS NOT NULL AND type IN ('credit', 'debit')
WINDOW recent AS (
    PARTITION BY company_id ORDER BY t.created_at::DATE RANGE INTERVAL 29 DAYS PRECEDING
)
