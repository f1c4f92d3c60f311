SELECT CASE grouping(account_id, month) WHEN 0 THEN 'account_month' WHEN 1 THEN 'account'
            ELSE 'all' END AS level,
       account_id, month, sum(amount)::DECIMAL(28, 2) AS total
FROM (SELECT *, date_trunc('month', created_at)::TIMESTAMP AS month FROM account_transactions)
GROUP BY ROLLUP (account_id, month)
