SELECT account_id,
       coalesce(sum(if(type = 'credit', amount, -amount)), 0)::DECIMAL(28, 2) AS balance,
       count(*) AS txn_count, max(created_at) AS last_transaction_at
FROM (SELECT DISTINCT * FROM account_transactions)
WHERE account_id IS NOT NULL
GROUP BY ALL
