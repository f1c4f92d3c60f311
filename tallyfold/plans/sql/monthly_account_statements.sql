WITH entries AS (
    SELECT account_id, date_trunc('month', created_at)::TIMESTAMP AS entry_month,
           coalesce(if(type = 'credit', amount, 0), 0) AS received,
           coalesce(if(type = 'credit', 0, amount), 0) AS spent
    FROM account_transactions
    WHERE account_id IN (SELECT id FROM accounts) AND created_at < TIMESTAMP '2026-04-01'
), months AS (
    SELECT account_id,
           unnest(generate_series(min(entry_month), TIMESTAMP '2026-03-01', INTERVAL 1 MONTH))
               AS month
    FROM entries
    GROUP BY account_id
)
SELECT account_id, month,
       sum(if(entry_month < month, received - spent, 0))::DECIMAL(28, 2) AS opening_balance,
       sum(if(entry_month = month, received, 0))::DECIMAL(28, 2) AS money_in,
       sum(if(entry_month = month, spent, 0))::DECIMAL(28, 2) AS money_out,
       sum(if(entry_month <= month, received - spent, 0))::DECIMAL(28, 2) AS closing_balance,
       count(*) FILTER (entry_month = month) AS txn_count
FROM months JOIN entries USING (account_id)
GROUP BY ALL
