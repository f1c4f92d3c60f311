SELECT a.id AS account_id,
       a.balance AS stored_balance,
       coalesce(sum(CASE type WHEN 'credit' THEN amount WHEN 'debit' THEN -amount END), 0)
           ::DECIMAL(28, 2) AS net_balance,
       coalesce(sum(if(type = 'credit', amount, -amount)), 0)::DECIMAL(28, 2) AS signed_balance,
       (stored_balance - signed_balance)::DECIMAL(28, 2) AS difference
FROM accounts a LEFT JOIN account_transactions t ON t.account_id = a.id
GROUP BY a.id, a.balance
