WITH recent AS (
    SELECT account_id,
           sum(if(type = 'credit', amount, 0)) AS credits,
           sum(if(type = 'debit', amount, 0)) AS debits
    FROM account_transactions
    WHERE created_at >= TIMESTAMP '2026-03-31' - INTERVAL 30 DAYS
    GROUP BY ALL
), signs AS (
    SELECT company_id, count(*) FILTER (balance < 0) AS negative_accounts,
           coalesce(sum(credits), 0)::DECIMAL(28, 2) AS total_credits,
           coalesce(sum(debits), 0)::DECIMAL(28, 2) AS total_debits,
           negative_accounts > 0 AS overdrawn, total_debits > 2 * total_credits AS high
    FROM accounts LEFT JOIN recent ON account_id = id
    GROUP BY company_id
)
SELECT name, industry, negative_accounts, total_credits, total_debits,
       if(overdrawn, if(high, 'both', 'negative_balance'), 'high_debits') AS risk_reason
FROM signs JOIN companies ON id = company_id
WHERE overdrawn OR high
ORDER BY negative_accounts DESC
