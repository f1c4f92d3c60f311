SELECT CASE WHEN a.id IS NULL THEN 'unknown_account'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN t.created_at IS NULL THEN 'missing_time'
            WHEN type IS NULL OR type NOT IN ('credit', 'debit') THEN 'unknown_type'
            ELSE 'loaded' END AS outcome,
       date_trunc('month', t.created_at)::TIMESTAMP AS month,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total
FROM (SELECT DISTINCT * FROM account_transactions) t LEFT JOIN accounts a ON a.id = t.account_id
GROUP BY ALL
